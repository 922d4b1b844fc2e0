"""Message volume and timing per ticker, over all messages with a valid timestamp, tagged or not."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.sentiment import STANCES, stance_counts
from tickertone.functions.times import epoch_seconds, market_phase, seconds_between
from tickertone.operators.messages import filter_valid_timestamps, with_stance

HOURS_PER_DAY = 24

# Output schema of aggregate_time_slots.
TIME_SLOT_SCHEMA = """
    ticker string, slot bigint, first_time timestamp_ntz, last_time timestamp_ntz, messages bigint,
    bullish bigint, bearish bigint
"""


def count_messages_per_day(messages: DataFrame) -> DataFrame:
    """Count messages per ticker and calendar day, omitting days with no messages."""
    day = F.col("message_time").cast("date").alias("calendar_day")
    return (
        filter_valid_timestamps(messages)
        .groupBy("ticker", day)
        .agg(F.count("*").alias("messages"))
    )


def fill_missing_days(daily_counts: DataFrame) -> DataFrame:
    """Zero-fill missing days between each ticker's first and last active day."""
    next_active_day = F.lead("calendar_day").over(
        Window.partitionBy("ticker").orderBy("calendar_day")
    )
    return (
        daily_counts.withColumn(
            "quiet_days", F.zeroifnull(F.datediff(next_active_day, "calendar_day") - 1)
        )
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "ticker",
            F.date_add("calendar_day", "days_on").alias("calendar_day"),
            F.when(F.col("days_on") == 0, F.col("messages"))
            .otherwise(0)
            .alias("messages"),
        )
    )


def detect_spikes(
    daily_counts: DataFrame,
    baseline_days: int = 28,
    min_messages: int = 10,
    min_surge: int = 3,
) -> DataFrame:
    """Find days when a ticker's message count is at least ``min_surge`` times its trailing mean.

    A day must have at least ``min_messages`` messages and a full ``baseline_days`` of history.
    """
    day_window = Window.partitionBy("ticker").orderBy(F.unix_date("calendar_day"))
    message_count = F.col("messages")
    trailing_count = F.col("recent")
    return (
        daily_counts.withColumns(
            {
                "recent": F.zeroifnull(
                    F.sum(message_count).over(
                        day_window.rangeBetween(-baseline_days, -1)
                    )
                ),
                "age_days": F.datediff(
                    "calendar_day", F.min("calendar_day").over(day_window)
                ),
            }
        )
        .filter(
            (F.col("age_days") >= baseline_days)
            & (message_count >= min_messages)
            & (message_count * baseline_days >= trailing_count * min_surge)
        )
        .select(
            "ticker",
            "calendar_day",
            message_count,
            (trailing_count / baseline_days).alias("baseline"),
        )
        .withColumn("surge", F.try_divide(message_count, F.col("baseline")))
    )


def count_messages_by_hour(messages: DataFrame) -> DataFrame:
    """Return each ticker's total ``messages`` and an ``hours`` map of counts by hour of day."""
    hour_entry = F.struct("hour", F.struct("messages", *STANCES))
    return (
        filter_valid_timestamps(with_stance(messages))
        .groupBy("ticker", F.hour("message_time").alias("hour"))
        .agg(F.count("*").alias("messages"), *stance_counts())
        .groupBy("ticker")
        .agg(
            F.sum("messages").alias("messages"),
            F.map_from_entries(F.collect_list(hour_entry)).alias("hours"),
        )
    )


def intraday_profile(messages: DataFrame) -> DataFrame:
    """Return each ticker's counts and message share for all 24 hours of the day."""
    hour = F.col("hour_of_day")
    counts = F.try_element_at("hours", hour)
    return (
        count_messages_by_hour(messages)
        .withColumn(
            "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .select(
            "ticker",
            hour,
            market_phase(hour).alias("phase"),
            *(
                F.zeroifnull(counts[name]).alias(name)
                for name in ("messages", *STANCES)
            ),
            (F.zeroifnull(counts["messages"]) / F.col("messages")).alias("hour_share"),
        )
    )


def aggregate_time_slots(messages: DataFrame, session_gap: timedelta) -> DataFrame:
    """Aggregate each ticker's messages into tumbling windows (slots) of length ``session_gap``.

    No gap within a slot is long enough to end a session, so sessions can be built from slots alone.
    The number of slots per ticker is bounded by the time range, regardless of message volume.
    """
    slot = F.floor(epoch_seconds(F.col("message_time")) / session_gap.total_seconds())
    return (
        filter_valid_timestamps(with_stance(messages))
        .groupBy("ticker", slot.alias("slot"))
        .agg(
            F.min("message_time").alias("first_time"),
            F.max("message_time").alias("last_time"),
            F.count("*").alias("messages"),
            *stance_counts(),
        )
    )


def extend_sessions(
    sessions: DataFrame, slots: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Merge new time slots into existing sessions, each keyed by its first slot.

    Returns new and updated sessions. Existing sessions that were merged into one keyed by an
    earlier slot are flagged with ``is_absorbed``.
    """
    time_window = Window.partitionBy("ticker").orderBy("first_time", "is_new")
    session_window = Window.partitionBy("ticker", "session")
    previous_end = F.max("last_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        seconds_between(previous_end, F.col("first_time"))
        <= session_gap.total_seconds()
    )
    intervals = sessions.select(*slots.columns, F.lit(False).alias("is_new")).union(
        slots.withColumn("is_new", F.lit(True))
    )
    return (
        intervals.withColumn("opens", ~is_within_gap.eqNullSafe(True))
        .withColumn(
            "session", F.max(F.when(F.col("opens"), F.col("slot"))).over(time_window)
        )
        .withColumns(
            {
                "is_changed": F.bool_or("is_new").over(session_window),
                "is_absorbed": ~F.col("is_new") & (F.col("slot") != F.col("session")),
                "last_time": F.max("last_time").over(session_window),
                **{
                    name: F.sum(name).over(session_window)
                    for name in ("messages", *STANCES)
                },
            }
        )
        .filter("is_changed AND (opens OR is_absorbed)")
        .select(*slots.columns, "is_absorbed")
    )
