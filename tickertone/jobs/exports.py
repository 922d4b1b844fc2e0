"""Jobs that export files for users and downstream tools. A rerun overwrites the previous export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone import defaults
from tickertone.jobs.notices import log
from tickertone.operators import activity, inventory, sentiment
from tickertone.operators.inventory import USER_STORE
from tickertone.operators.messages import parse_messages
from tickertone.sources.exports import publish_export, write_csv_per_ticker, write_lines
from tickertone.sources.message_store import read_watchlist_messages
from tickertone.sources.scratch import materialize
from tickertone.sources.tables import (
    read_catalogue,
    read_list,
    read_messages,
    read_user_messages,
)
from tickertone.sources.ticker_layout import (
    BUCKET_COLUMN,
    DEFAULT_BUCKETS,
    get_ticker_bucket,
    repartition_and_sort,
)


def _read_listed_messages(
    spark: SparkSession, messages: str, ticker_list: str | None
) -> DataFrame:
    if ticker_list is None:
        return read_messages(spark, messages)
    return read_watchlist_messages(
        spark, messages, inventory.parse_name_list(read_list(spark, ticker_list))
    )


def export_sentiment(
    spark: SparkSession, messages: str, ticker_list: str, output: str
) -> DataFrame:
    """Write each listed ticker's daily sentiment as CSV under ``sentiment``, and read it back."""
    counts_df = sentiment.compute_daily_counts(
        _read_listed_messages(spark, messages, ticker_list)
    )
    series_df = sentiment.with_sentiment_index(counts_df).select(
        "ticker", "trading_day", "sentiment"
    )
    return write_csv_per_ticker(series_df, output, "sentiment", "trading_day")


def export_activity(
    spark: SparkSession, messages: str, output: str, ticker_list: str | None = None
) -> DataFrame:
    """Write daily message counts as CSV under ``activity``, for all tickers or those listed.

    Days without messages are zero-filled so that gaps in the history are visible in charts.
    """
    counts_df = activity.count_messages_per_day(
        _read_listed_messages(spark, messages, ticker_list)
    )
    series_df = activity.fill_missing_days(counts_df)
    return write_csv_per_ticker(series_df, output, "activity", "calendar_day")


def export_chart_activity(
    spark: SparkSession,
    messages: str,
    ticker_list: str,
    output: str,
    start: date = defaults.CHART_START,
    end: date = defaults.CHART_END,
) -> DataFrame:
    """Export the listed tickers' full activity history and return the chart's date range."""
    exported_df = export_activity(spark, messages, output, ticker_list)
    return exported_df.filter(F.col("calendar_day").between(start, end))


def export_active_users(
    spark: SparkSession,
    user_messages: str,
    catalogue: str,
    output: str,
    above: int = defaults.LARGE_USER_MESSAGES,
) -> DataFrame:
    """Rank all users by message count and write those above the threshold to ``active_users``."""
    sizes_df = inventory.sizes(
        read_user_messages(spark, user_messages),
        USER_STORE,
        read_catalogue(spark, catalogue),
    )
    users_df = inventory.rank_by_size(
        sizes_df.withColumn("active", F.col("messages") > above), USER_STORE
    )
    write_lines(
        users_df.filter("active").select(F.lower("author")), output, "active_users"
    )
    collection_count, active_count = users_df.agg(
        F.count("*"), F.count_if("active")
    ).first()
    log.info("%d user collections, %d of them active", collection_count, active_count)
    return users_df


def export_user_sizes(
    spark: SparkSession, user_messages: str, user_list: str, output: str
) -> DataFrame:
    """Write a line to ``user_sizes`` for each listed user who has stored messages."""
    users_df = inventory.parse_name_list(read_list(spark, user_list), USER_STORE)
    log.info("%d distinct users are listed", users_df.count())
    messages_df = read_user_messages(spark, user_messages)
    sizes_df = materialize(inventory.get_listed_user_sizes(users_df, messages_df))
    write_lines(sizes_df.select("report_line"), output, "user_sizes")
    return sizes_df


def export_parsed_messages(
    spark: SparkSession, messages: str, output: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write the store as the typed table ``parsed_messages``, bucketed by ticker, and read it back.

    A single pass writes two partitions: ``status=readable``, and ``status=quarantined`` for
    messages with unparseable timestamps. Only quarantined rows keep their raw ``created_at``.
    """
    has_valid_time = F.col("message_time").isNotNull()
    columns = (
        "ticker id author message_time pre_trade trading_day tagged stance body".split()
    )
    parsed_df = parse_messages(read_messages(spark, messages)).select(
        *columns,
        F.when(~has_valid_time, F.col("created_at")).alias("created_at"),
        F.when(has_valid_time, "readable").otherwise("quarantined").alias("status"),
    )
    bucketed_df = parsed_df.withColumn(BUCKET_COLUMN, get_ticker_bucket(F.lit(buckets)))
    partition_cols = ["status", BUCKET_COLUMN]
    writer = repartition_and_sort(
        bucketed_df, partition_cols, F.col("id")
    ).write.partitionBy(*partition_cols)
    path = publish_export(spark, output, "parsed_messages", writer.parquet)
    return spark.read.schema(bucketed_df.schema).parquet(path).select(*columns)
