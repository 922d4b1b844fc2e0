"""Queries that inspect, profile and audit the message stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone import defaults
from tickertone.jobs import exports, reports
from tickertone.operators import audits, bars, inventory, messages, pages
from tickertone.operators.inventory import TICKER_STORE, USER_STORE
from tickertone.sources.scratch import new_scratch_path
from tickertone.sources.tables import Tables


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export typed messages with timestamp, trading day and stance; quarantine malformed rows."""
    source_path = Tables(spark, data_dir).path("ticker_messages")
    return exports.export_parsed_messages(
        spark, source_path, new_scratch_path(spark, "parsed")
    )


def messages_for_author(
    spark: SparkSession, data_dir: str, name: str = "QuorvelWire"
) -> DataFrame:
    """Return all messages in a followed user's collection."""
    return messages.filter_by_author(Tables(spark, data_dir).user_messages, name)


def messages_in_watchlist(
    spark: SparkSession, data_dir: str, name: str = "export"
) -> DataFrame:
    """Return tagged messages for the tickers on a manually maintained watchlist."""
    tables = Tables(spark, data_dir)
    tickers = inventory.parse_name_list(
        tables.list_lines.filter(F.col("list_name") == name)
    )
    return messages.filter_by_tickers(messages.filter_tagged(tables.messages), tickers)


def latest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 messages for each ticker."""
    return messages.get_latest_messages(Tables(spark, data_dir).messages, count=20)


def messages_by_text_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ticker's messages lexicographically by the raw date string."""
    return messages.rank_by_date_string(Tables(spark, data_dir).messages)


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known ticker's message count, id range, and first and last creation time."""
    tables = Tables(spark, data_dir)
    return inventory.build_ticker_profiles(tables.messages, tables.catalogue)


def top_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers with more than 100 messages, ranked by message count."""
    return reports.top_tickers(spark, Tables(spark, data_dir).path("ticker_messages"))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all user collections by size and export the names of those with over 50 messages."""
    tables = Tables(spark, data_dir)
    return exports.export_active_users(
        spark,
        tables.path("user_messages"),
        tables.path("store_collections"),
        new_scratch_path(spark, "users"),
    )


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per store with counts of messages and total, empty and large collections."""
    tables = Tables(spark, data_dir)
    ticker_summary = inventory.summarise_store(
        tables.messages, TICKER_STORE, tables.catalogue, defaults.LARGE_TICKER_MESSAGES
    )
    user_summary = inventory.summarise_store(
        tables.user_messages, USER_STORE, tables.catalogue, defaults.LARGE_USER_MESSAGES
    )
    return ticker_summary.union(user_summary)


def store_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's messages included in the sentiment index, and exclusions by reason."""
    return audits.audit_message_quality(Tables(spark, data_dir).messages)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each followed user's messages are in the ticker store with matching tags."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_user_messages(tables.user_messages, tables.messages)


def cross_post_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's ingestion coverage from cross-posts stored under other tickers."""
    tables = Tables(spark, data_dir)
    known_tickers = inventory.get_catalogued_names(tables.catalogue, TICKER_STORE)
    return audits.compute_cross_post_coverage(tables.messages, known_tickers)


def research_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the research universe from watcher counts, message volume and price availability."""
    tables = Tables(spark, data_dir)
    return inventory.build_research_universe(
        tables.catalogue,
        tables.messages,
        pages.get_current_watchers(tables.pages),
        bars.get_price_days(
            bars.filter_date_range(
                tables.downloads, defaults.STUDY_START, defaults.STUDY_END
            )
        ),
        defaults.LARGE_TICKER_MESSAGES,
        defaults.HIGH_WATCHER_THRESHOLD,
    )
