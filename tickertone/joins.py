"""Join helpers for skewed data, where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it is small enough. It should be cheap to count."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join to be a sort-merge join, unless the other side has a broadcast hint.

    Spark estimates size from the source files, so it could collect the rows to the driver for a
    broadcast even if they have since been exploded or are highly compressible duplicates.
    """
    return df.hint("merge")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows that may have a hot key.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not true
    of an aggregation on the join key. The extra exchange also exposes the lookup's actual size.
    """
    return aggregated.hint("rebalance")


def make_ticker_filter(tickers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters rows to ``tickers``, which should be cheap to count."""
    tickers = tickers.select("ticker")
    is_small = _is_broadcastable(tickers)
    lookup = F.broadcast(tickers) if is_small else prepare_for_skew_join(tickers)

    def filter_by_ticker(df: DataFrame) -> DataFrame:
        filtered = df.join(lookup, "ticker", "left_semi").select(*df.columns)
        # Without the rebalance, the next step would reuse the join's partitioning by ticker, and
        # Spark would preserve that partitioning instead of splitting skewed partitions.
        return filtered if is_small else filtered.hint("rebalance")

    return filter_by_ticker


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS
