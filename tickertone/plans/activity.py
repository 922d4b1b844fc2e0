"""Queries for message volume and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import exports
from tickertone.operators import activity
from tickertone.sources.scratch import new_scratch_path
from tickertone.sources.tables import Tables


def daily_activity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export message counts per ticker and calendar day as CSV, including days with no messages."""
    messages_path = Tables(spark, data_dir).path("ticker_messages")
    return exports.export_activity(
        spark, messages_path, new_scratch_path(spark, "activity")
    )


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a ticker's message volume is at least 3x its trailing four-week baseline."""
    return activity.detect_spikes(
        activity.count_messages_per_day(Tables(spark, data_dir).messages)
    )


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's message activity and sentiment by hour of day."""
    return activity.intraday_profile(Tables(spark, data_dir).messages)
