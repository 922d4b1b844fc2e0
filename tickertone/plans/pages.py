"""Queries over saved symbol pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import reports
from tickertone.operators import pages
from tickertone.sources.tables import Tables


def stream_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's stream id, which is required to mine its messages."""
    return pages.get_stream_ids(Tables(spark, data_dir).pages)


def top_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tickers with more than 20,000 watchers."""
    tables = Tables(spark, data_dir)
    return reports.top_watched(
        spark, tables.path("symbol_pages"), tables.path("store_collections")
    )


def watcher_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's watcher count history, with the validity period of each count."""
    return pages.build_watcher_history(Tables(spark, data_dir).pages)
