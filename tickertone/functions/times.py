"""Timestamp and trading-day expressions. All use wall-clock time and ignore the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's timestamp format, e.g. "Tue, 07 Mar 2017 09:05:00 -0400".
CREATED_AT_PATTERN = r"\A[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} (?!0000)\d{4} \d{1,2}:\d{1,2}:\d{1,2} -\d{1,6}\z"
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Start of the trading day and market close, as hours in the feed's wall-clock time.
OPEN_HOUR = 12
CLOSE_HOUR = 20

SECONDS_PER_DAY = 86_400


def parse_created_at(text: Column) -> Column:
    """Parse a ``created_at`` string as ``timestamp_ntz``, ignoring its offset; null if invalid."""
    day, month_name, year, time_of_day = (
        F.substring_index(F.substring_index(text, " ", pos), " ", -1)
        for pos in (2, 3, 4, 5)
    )
    month = F.find_in_set(F.lower(month_name), F.lit(MONTHS)).cast("string")
    # Spark's lenient format parser uses the session time zone, which shifts timestamps that fall
    # in a daylight-saving gap. Casting avoids that and rejects dates that do not exist.
    iso_string = F.concat(F.concat_ws("-", year, month, day), F.lit(" "), time_of_day)
    return F.when(text.rlike(CREATED_AT_PATTERN), iso_string.try_cast("timestamp_ntz"))


def trading_day(time: Column) -> Column:
    """Return the noon-to-noon trading day; times before the open belong to the previous day."""
    return (time - F.expr(f"INTERVAL {OPEN_HOUR} HOURS")).cast("date")


def is_pre_trade(time: Column) -> Column:
    """Check whether the timestamp is before the market open on its calendar date."""
    return F.hour(time) < OPEN_HOUR


def is_trading_hour(hour: Column) -> Column:
    """Check whether the hour of day is within trading hours."""
    return hour.between(OPEN_HOUR, CLOSE_HOUR - 1)


def market_phase(hour: Column) -> Column:
    """Classify an hour of day as ``pre_trade``, ``trading`` or ``after_close``."""
    return (
        F.when(hour < OPEN_HOUR, "pre_trade")
        .when(hour < CLOSE_HOUR, "trading")
        .otherwise("after_close")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(time: Column) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)


def whole_days(seconds: Column) -> Column:
    """Convert seconds to days, rounding down, so -1 hour becomes -1 day."""
    return F.floor(seconds / SECONDS_PER_DAY)


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(time))
