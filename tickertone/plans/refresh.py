"""Queries that build a derived table and refresh it incrementally, as a nightly job would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import refresh
from tickertone.sources.scratch import new_scratch_path
from tickertone.sources.tables import Tables


def sentiment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sentiment table from the store, then refresh it from the feed."""
    tables = Tables(spark, data_dir)
    return refresh.refresh_sentiment(
        spark,
        new_scratch_path(spark, "store"),
        new_scratch_path(spark, "tables"),
        history=tables.path("ticker_messages"),
        feed=tables.path("feed_replies"),
        feed_format="parquet",
    )
