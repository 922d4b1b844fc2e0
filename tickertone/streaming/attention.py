"""Streaming jobs that track watcher counts and message activity sessions per ticker."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.defaults import HIGH_WATCHER_THRESHOLD
from tickertone.operators import activity
from tickertone.operators.pages import get_latest_visits, extract_watcher_readings
from tickertone.sources import schemas
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.sources.scratch import materialize
from tickertone.sources.ticker_layout import PartitionLayout
from tickertone.streaming.runner import (
    read_file_stream,
    read_message_stream,
    run,
    run_with_batch_id,
)

MAX_PAUSE_MINUTES = 30

_SESSION_PERIOD = timedelta(days=128)


def top_watched_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of ``top_watched``."""
    schema = "ticker string, watchers bigint, fetched_at timestamp_ntz"
    return PartitionedTable(spark, f"{output}/top_watched", schema, ["ticker"])


def top_watched(
    spark: SparkSession,
    pages: str,
    output: str,
    above: int = HIGH_WATCHER_THRESHOLD,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Maintain a table of tickers with more than ``above`` watchers from a stream of symbol pages.

    Pages without a parsable count are ignored, so a ticker retains its last valid count.
    """
    table = top_watched_table(spark, output)
    page_stream = read_file_stream(
        spark, pages, schemas.SYMBOL_PAGES, files_per_batch, archive
    )
    run(
        get_latest_visits(extract_watcher_readings(page_stream), "watchers"),
        lambda batch_df: table.upsert(batch_df, remove_if=F.col("watchers") <= above),
        output,
        poll_seconds,
    )
    return table.read()


def sessions_table(
    spark: SparkSession, output: str, max_pause_minutes: int = MAX_PAUSE_MINUTES
) -> PartitionedTable:
    """Return the ``activity_sessions`` output table, including sessions below ``min_messages``."""
    slots_per_period = -(-_SESSION_PERIOD // timedelta(minutes=max_pause_minutes))
    key = ["ticker", "slot"]
    layout = PartitionLayout("slot", slots_per_period)
    return PartitionedTable(
        spark, f"{output}/sessions", activity.TIME_SLOT_SCHEMA, key, layout
    )


def activity_sessions(
    spark: SparkSession,
    messages: str,
    output: str,
    max_pause_minutes: int = MAX_PAUSE_MINUTES,
    min_messages: int = 3,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Incrementally sessionize each ticker's messages. A late message may merge two sessions.

    Spark's session windows would send all of a ticker's messages through one task and, without a
    watermark, rewrite every session in every batch. Instead, each batch is aggregated into fixed
    time slots and merged only with neighbouring sessions. A session of any duration is one row.
    """
    session_gap = timedelta(minutes=max_pause_minutes)
    table = sessions_table(spark, output, max_pause_minutes)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.position() == [batch_id]:
            return
        slots = materialize(activity.aggregate_time_slots(batch_df, session_gap))
        spans = table.layout.spans(slots).withColumn("high", F.col("high") + 1)
        sessions = activity.extend_sessions(
            table.read_around(spans, 1, 0), slots, session_gap
        )
        table.upsert(sessions, remove_if=F.col("is_absorbed"), position=[batch_id])

    message_stream = read_message_stream(spark, messages, files_per_batch, archive)
    run_with_batch_id(message_stream, write_batch, output, poll_seconds)
    return table.read().filter(F.col("messages") >= min_messages).drop("slot")
