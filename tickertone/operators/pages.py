"""Extract stream ids and watcher counts from symbol page snapshots without shuffling the HTML."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.html import stream_id, watcher_count
from tickertone.operators.ordering import BlockedOrder, get_id_block
from tickertone.operators.rows import with_non_null_column

# Snapshot ids are unique, so a block holds at most 2**16 snapshots.
_SNAPSHOT_BLOCK_BITS = 16


def get_latest_visits(visits: DataFrame, value_col: str) -> DataFrame:
    """Return the latest page visit and its ``value_col`` for each lower-cased ticker."""
    return (
        visits.groupBy(F.lower("ticker").alias("ticker"))
        .agg(F.max(F.struct("fetched_at", "snapshot_id", value_col)).alias("latest"))
        .select("ticker", "latest.*")
    )


def get_stream_ids(pages: DataFrame) -> DataFrame:
    """Return the stream id from each ticker's latest page. Tickers without one cannot be scraped."""
    visits = pages.withColumn("stream_id", stream_id(F.col("html")))
    return get_latest_visits(visits, "stream_id").select(
        "ticker",
        "snapshot_id",
        "stream_id",
        F.col("stream_id").isNotNull().alias("has_stream"),
    )


def get_current_watchers(pages: DataFrame) -> DataFrame:
    """Return the watcher count from each ticker's latest page, or null if that page has none."""
    return get_latest_visits(
        pages.withColumn("watchers", watcher_count(F.col("html"))), "watchers"
    )


def extract_watcher_readings(pages: DataFrame) -> DataFrame:
    """Parse the watcher count from each snapshot, dropping snapshots without one."""
    return with_non_null_column(pages, "watchers", watcher_count(F.col("html"))).select(
        F.lower("ticker").alias("ticker"), "snapshot_id", "fetched_at", "watchers"
    )


def build_watcher_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per ticker and period of unchanged watcher count."""
    visit_order = BlockedOrder(
        keys=["ticker"],
        order=F.struct("fetched_at", "snapshot_id"),
        block=F.col("fetched_at").cast("date"),
    )
    readings = _deduplicate_readings(extract_watcher_readings(pages))
    changes = visit_order.with_previous(readings, "watchers").filter(
        ~F.col("watchers").eqNullSafe(F.col("previous_watchers"))
    )
    return visit_order.with_next(changes, "fetched_at").select(
        "ticker",
        "snapshot_id",
        F.col("fetched_at").alias("valid_from"),
        F.col("next_fetched_at").alias("valid_to"),
        "watchers",
        (F.col("watchers") - F.col("previous_watchers")).alias("gained"),
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Drop consecutive duplicate readings with the same timestamp, per id block to limit skew."""
    timestamp_window = Window.partitionBy(
        "ticker", "fetched_at", get_id_block(F.col("snapshot_id"), _SNAPSHOT_BLOCK_BITS)
    ).orderBy("snapshot_id")
    is_duplicate = (
        F.lag("watchers").over(timestamp_window).eqNullSafe(F.col("watchers"))
    )
    return (
        readings.withColumn("is_copy", is_duplicate)
        .filter(~F.col("is_copy"))
        .drop("is_copy")
    )
