"""Test sentiment and the main report against small, hand-calculated examples."""

import math
from datetime import date, datetime

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    DAY,
    NOON,
    SECOND,
    make_bar,
    make_df,
    make_message,
    make_messages_df,
)
from tickertone.operators import bars, panel, sentiment
from tickertone.sources import schemas

COUNTS_SCHEMA = "ticker string, trading_day date, bullish bigint, bearish bigint"
MONDAY = NOON.date()


def test_daily_counts_require_bullish_or_bearish_tag_and_valid_timestamp(spark):
    messages = [
        make_message("a", 1, "Bullish"),
        make_message("a", 2, "bullish", NOON + DAY - SECOND),
        make_message("a", 3, "BEARISH", NOON - SECOND),
        make_message("a", 4, "neutral", NOON + 5 * DAY),
        make_message("a", 5, None, NOON + 6 * DAY),
        make_message("a", 6, "bullish", "yesterday"),
    ]
    assert_rows_equal(
        sentiment.with_sentiment_index(
            sentiment.compute_daily_counts(make_messages_df(spark, messages))
        ),
        [("a", MONDAY, 2, 0, math.log(3)), ("a", MONDAY - DAY, 0, 1, math.log(1 / 2))],
    )


def test_monday_smoothed_sentiment_includes_weekend_counts(spark):
    counts_df = make_df(
        spark,
        [("a", MONDAY - lag * DAY, lag + 1, 1) for lag in range(3)],
        COUNTS_SCHEMA,
    )
    downloads = [
        make_bar("A", MONDAY + offset * DAY, 10.0, 10.0 + offset) for offset in range(8)
    ]
    prices_df = bars.get_latest_bars(make_df(spark, downloads, schemas.PRICE_DOWNLOADS))
    null_rows = [
        ("a", MONDAY + offset * DAY, None, None, None) for offset in range(1, 8)
    ]
    assert_rows_equal(
        panel.price_history(prices_df, counts_df),
        [("a", MONDAY, 0.7, math.log(7 / 4), None), *null_rows],
    )


def test_decay_is_numerically_stable_across_centuries_and_epochs(spark):
    days = [
        date(1700, 1, 1),
        *(date(1969, 12, 20) + 3 * step * DAY for step in range(600)),
    ]
    days.append(date(9999, 1, 1))
    expected = []
    for day in days:
        weight = sum(
            0.5 ** ((day - prior_day).days / 3)
            for prior_day in days
            if prior_day <= day
        )
        expected.append(("a", day, 5 * weight, 0.0, math.log(1 + 5 * weight)))
    counts_df = make_df(spark, [("a", day, 5, 0) for day in days], COUNTS_SCHEMA)
    assert_rows_equal(
        sentiment.compute_decayed_sentiment(counts_df, half_life_days=3), expected
    )


def test_overnight_window_spans_close_to_next_open(spark):
    friday_close = datetime(2016, 3, 4, 20)
    timestamps = [
        friday_close - SECOND,
        friday_close,
        friday_close + DAY - SECOND,
        NOON - SECOND,
        NOON,
    ]
    messages_df = make_messages_df(
        spark, [make_message("a", i, time=ts) for i, ts in enumerate(timestamps)]
    )
    downloads = [
        make_bar("a", friday_close.date(), 1.0, 8.0),
        make_bar("a", MONDAY, 10.0, 1.0),
    ]
    prices_df = bars.get_latest_bars(make_df(spark, downloads, schemas.PRICE_DOWNLOADS))
    assert_rows_equal(
        panel.compute_overnight_sentiment(prices_df, messages_df),
        [("a", MONDAY, 3, 0, math.log(4), 0.25)],
    )


def test_trade_requires_bar_within_five_days(spark):
    downloads = [
        make_bar("a", MONDAY, 10.0, 12.0),
        make_bar("a", MONDAY + 2 * DAY, 10.0, 9.0),
    ]
    prices_df = bars.get_latest_bars(make_df(spark, downloads, schemas.PRICE_DOWNLOADS))
    expected_before_monday = [(MONDAY - lag * DAY, 0.2) for lag in range(1, 6)]
    assert_rows_equal(
        bars.simulate_trades(prices_df, horizon=1).select("trading_day", "growth"),
        [*expected_before_monday, (MONDAY, -0.1), (MONDAY + DAY, -0.1)],
    )
