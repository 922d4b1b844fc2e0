"""Queries over the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import mining
from tickertone.operators import feed
from tickertone.sources.scratch import new_scratch_path
from tickertone.sources.tables import Tables


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode feed replies into one row per message within the call's id bound."""
    replies_path = Tables(spark, data_dir).path("feed_replies")
    return mining.decode_feed(
        spark, replies_path, new_scratch_path(spark, "feed"), feed_format="parquet"
    )


def rejected_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusable replies that should be refetched, each with its rejection reason."""
    return feed.get_rejected_replies(
        feed.decode_replies(Tables(spark, data_dir).replies)
    )


def reply_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit pagination per mining run: each call's outcome and whether it used the prior cursor."""
    return feed.check_cursor_continuity(Tables(spark, data_dir).replies)


def ingest_until_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each reply up to its first duplicate message and return the messages ingested."""
    tables = Tables(spark, data_dir)
    return mining.ingest_until_duplicate(
        spark,
        tables.path("feed_replies"),
        new_scratch_path(spark, "store"),
        history=tables.path("ticker_messages"),
        feed_format="parquet",
    )


def feed_poll_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from landed replies and report what each call stored, its outcome and next cursor."""
    tables = Tables(spark, data_dir)
    return mining.backfill_feed(
        spark,
        tables.path("symbol_pages"),
        tables.path("feed_replies"),
        new_scratch_path(spark, "store"),
        history=tables.path("ticker_messages"),
        feed_format="parquet",
    )


def user_store_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover tagged messages missing from the ticker store using followed users' collections."""
    tables = Tables(spark, data_dir)
    return mining.recover_from_users(
        spark,
        tables.path("user_messages"),
        tables.path("store_collections"),
        new_scratch_path(spark, "store"),
        history=tables.path("ticker_messages"),
    )
