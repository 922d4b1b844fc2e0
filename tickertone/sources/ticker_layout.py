"""Partition layout for reading a few tickers or a short time range without a full scan.

Tickers are hashed into a ``bucket`` and sorted within each file. Reading one ticker skips the other
buckets and most row groups, without creating small files for low-volume tickers. Bucket names
include the bucket count (e.g. ``3of16``), so later appends can use more buckets as a table grows.
Incrementally updated tables are also partitioned by ``period``, derived from a column that
increases over time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16
BUCKET_COLUMN = "bucket"
PERIOD_COLUMN = "period"

# Later periods are clamped to this one, so outliers cannot create unbounded numbers of partitions.
MAX_PERIOD = 255


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by ticker bucket and period of ``along``, an integer, date or timestamp column.

    A *span* is a ticker's range of positions from ``low`` to ``high``; null means unbounded.
    """

    along: str | None = None
    period_length: int = 1
    in_days: bool = False
    buckets: int = 4

    @property
    def position(self) -> Column:
        value = F.col(self.along) if self.along else F.lit(0)
        return (F.unix_date(value.cast("date")) if self.in_days else value).cast("long")

    def period_of(self, position: Column) -> Column:
        period = F.greatest(F.floor(position / self.period_length), F.lit(0))
        return F.least(period, F.lit(MAX_PERIOD)).cast("int")

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        bucket = get_ticker_bucket(F.lit(self.buckets))
        return df.withColumns(
            {BUCKET_COLUMN: bucket, PERIOD_COLUMN: self.period_of(self.position)}
        )

    def spans(self, df: DataFrame) -> DataFrame:
        """Return each ticker's minimum and maximum position as ``low`` and ``high``."""
        return df.groupBy("ticker").agg(
            F.min(self.position).alias("low"), F.max(self.position).alias("high")
        )


def build_daily_layout(date_col: str) -> PartitionLayout:
    """Build the layout for tables with one row per ticker and day (far smaller than the store)."""
    return PartitionLayout(date_col, period_length=256, in_days=True)


def get_ticker_bucket(num_buckets: Column) -> Column:
    """Return the name of the ticker's hash bucket for the given bucket count."""
    return F.concat_ws("of", F.pmod(F.xxhash64("ticker"), num_buckets), num_buckets)


def repartition_and_sort(
    df: DataFrame, partition_cols: list[str], sort_col: Column
) -> DataFrame:
    """Repartition by the partition columns and sort within partitions to enable data skipping."""
    # Unlike a repartition, a rebalance splits a hot ticker's skewed bucket across many tasks. It
    # requires adaptive query execution (AQE).
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    repartitioned_df = (
        df.hint("rebalance", *partition_cols)
        if aqe_enabled
        else df.repartition(*partition_cols)
    )
    return repartitioned_df.sortWithinPartitions(*partition_cols, "ticker", sort_col)
