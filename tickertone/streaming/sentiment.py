"""Streaming jobs that maintain sentiment tables. Their state is one row per ticker and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.defaults import LONG_WINDOW
from tickertone.functions.sentiment import STANCES
from tickertone.operators import bars
from tickertone.operators.messages import extract_opinions
from tickertone.operators.sentiment import (
    trading_day_window,
    compute_daily_counts,
    build_smoothed_indexes,
    compute_watermarked_counts,
    with_sentiment_index,
)
from tickertone.sources import schemas
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.sources.scratch import cached
from tickertone.sources.ticker_layout import build_daily_layout
from tickertone.streaming.runner import read_file_stream, read_message_stream, run

_DAILY_COUNTS_SCHEMA = "ticker string, trading_day date, bullish bigint, bearish bigint"


def _daily_table(
    spark: SparkSession, path: str, schema: str, date_col: str = "trading_day"
) -> PartitionedTable:
    return PartitionedTable(
        spark, path, schema, ["ticker", date_col], build_daily_layout(date_col)
    )


def _counts(message_stream: DataFrame, max_delay_days: int | None) -> DataFrame:
    if max_delay_days is None:
        return compute_daily_counts(message_stream)
    return compute_watermarked_counts(message_stream, max_delay_days)


def daily_sentiment_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of ``daily_sentiment``."""
    return _daily_table(
        spark, f"{output}/daily_sentiment", f"{_DAILY_COUNTS_SCHEMA}, sentiment double"
    )


def daily_sentiment(
    spark: SparkSession,
    messages: str,
    output: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    archive: str | None = None,
    max_delay_days: int | None = None,
) -> DataFrame:
    """Maintain counts and sentiment per ticker and trading day from a message stream.

    For a chronological feed, ``max_delay_days`` sets a watermark that bounds the streaming state.
    A day that ended that long before the latest message is final: it stays in the table, its state
    is evicted, and its late messages are dropped. Do not change this setting for an existing
    ``output`` directory.
    """
    table = daily_sentiment_table(spark, output)
    message_stream = read_message_stream(spark, messages, files_per_batch, archive)
    run(
        with_sentiment_index(_counts(message_stream, max_delay_days)),
        table.upsert,
        output,
        poll_seconds,
    )
    return table.read()


def rolling_sentiment_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of ``rolling_sentiment``."""
    schema = (
        "ticker string, trading_day date, sentiment_3ma double, sentiment_7ma double"
    )
    return _daily_table(spark, f"{output}/rolling_sentiment", schema)


def rolling_sentiment(
    spark: SparkSession,
    messages: str,
    output: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    archive: str | None = None,
    max_delay_days: int | None = None,
) -> DataFrame:
    """Maintain rolling sentiment, recomputing every day whose window contains an updated day.

    The windows are row-based over observed days, which streaming time windows cannot express. The
    stream therefore maintains daily counts, and each batch recomputes the windows around the days
    it updated. ``max_delay_days`` bounds the state as in ``daily_sentiment``.
    """
    counts_table = _daily_table(spark, f"{output}/counts", _DAILY_COUNTS_SCHEMA)
    table = rolling_sentiment_table(spark, output)
    lookback = LONG_WINDOW - 1

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            counts_table.upsert(batch_df)
            counts_df = counts_table.read_around(
                counts_table.layout.spans(batch_df), before=lookback, after=lookback
            )
        window_includes_update = (
            F.min("side").over(trading_day_window().rowsBetween(-lookback, 0)) <= 0
        )
        is_affected = (F.col("side") >= 0) & window_includes_update
        smoothed_df = counts_df.withColumns(
            {**build_smoothed_indexes(trading_day_window()), "is_affected": is_affected}
        )
        table.upsert(smoothed_df.filter("is_affected"))

    message_stream = read_message_stream(spark, messages, files_per_batch, archive)
    run(_counts(message_stream, max_delay_days), write_batch, output, poll_seconds)
    return table.read()


def price_sentiment_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of ``price_sentiment``."""
    schema = """
        ticker string, merge_date date, open_price double, close_price double, volume bigint,
        bullish bigint, bearish bigint, sentiment double
    """
    return _daily_table(spark, f"{output}/price_sentiment", schema, "merge_date")


def price_sentiment(
    spark: SparkSession,
    messages: str,
    downloads: str,
    output: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Maintain a daily table of prices and sentiment from the price and message streams.

    The streams are unioned into one aggregation. Unlike a stream-stream outer join, this needs no
    watermark, so either side may lag by any amount.
    """
    opinion_stream = extract_opinions(
        read_message_stream(spark, messages, files_per_batch, archive)
    )
    price_stream = bars.clean_downloads(
        read_file_stream(
            spark, downloads, schemas.PRICE_DOWNLOADS, files_per_batch, archive
        )
    )
    daily_aggregates = (
        opinion_stream.select(
            "ticker", F.col("trading_day").alias("merge_date"), "stance"
        )
        .unionByName(
            price_stream.withColumnRenamed("bar_date", "merge_date"),
            allowMissingColumns=True,
        )
        .groupBy("ticker", "merge_date")
        .agg(
            *bars.latest_value_aggregates(["open_price", "close_price", "volume"]),
            # Use sum rather than count so the result is null on days with only a price bar.
            *(
                F.sum((F.col("stance") == stance).cast("int")).alias(stance)
                for stance in STANCES
            ),
        )
    )
    table = price_sentiment_table(spark, output)
    run(with_sentiment_index(daily_aggregates), table.upsert, output, poll_seconds)
    return table.read()
