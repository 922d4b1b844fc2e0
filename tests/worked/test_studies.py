"""Test correlations, regressions and backtests on series with known results."""

from datetime import date
from math import log, sqrt

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    make_bar,
    make_daily_bars,
    date_at_offset,
    make_daily_messages,
)

# Sentiment is proportional to -1, 0, 1. Returns are 0.1, 0.2, 0.6 (mean-centered: -0.2, -0.1, 0.3).
RISING_SENTIMENT = {0: "-", 1: "+-", 2: "+"}
RISING_CORRELATION = 0.5 / sqrt(2 * 0.14)


def test_correlation_requires_three_pairs(query):
    bars = make_daily_bars("a", [10] * 7 + [11, 12, 16])
    assert_rows_equal(
        query(
            "sentiment_growth_correlation",
            ticker_messages=make_daily_messages("a", RISING_SENTIMENT),
            price_bars=bars,
        ),
        [("a", 1, 3, RISING_CORRELATION), ("a", 3, 1, None)],
    )


def test_each_lead_or_lag_step_drops_one_pair(query):
    tables = {
        "ticker_messages": make_daily_messages("a", RISING_SENTIMENT),
        "price_bars": make_daily_bars("a", [10, 11, 12, 16]),
    }
    assert_rows_equal(
        query("sentiment_lead_lag", **tables).drop("ticker"),
        [
            (-2, 1, None),
            (-1, 2, None),
            (0, 3, 1.0),
            (1, 3, RISING_CORRELATION),
            (2, 2, None),
            (3, 1, None),
        ],
    )


def test_equal_sentiments_share_a_quintile(query):
    cases = {"a": ("---", 9), "b": ("++-", 10), "c": ("+-+", 12), "d": ("+++", 15)}
    messages = [
        row
        for ticker, (tags, _) in cases.items()
        for row in make_daily_messages(ticker, dict(enumerate(tags, -2)))
    ]
    bars = [
        row
        for ticker, (_, close) in cases.items()
        for row in make_daily_bars(ticker, [close] * 8)
    ]
    month_start = date(2016, 3, 1)
    assert_rows_equal(
        query("sentiment_quintile_growth", ticker_messages=messages, price_bars=bars),
        [
            (month_start, 1, 1, -0.1, 0),
            (month_start, 2, 2, 0.1, 1),
            (month_start, 4, 1, 0.5, 1),
        ],
    )


def test_regression_recovers_known_coefficients_from_thirty_observations(query):
    bullish_counts = [1 + day * day % 5 for day in range(36)]
    forward_returns = [
        0.1
        + 0.2 * log(1 + sum(bullish_counts[n - 2 : n + 1]))
        - 0.3 * log(1 + sum(bullish_counts[n - 6 : n + 1]))
        for n in range(6, 36)
    ]
    prices = [10] * 13 + [
        10 * (1 + forward_return) for forward_return in forward_returns
    ]
    tags_by_day = {day: "+" * count for day, count in enumerate(bullish_counts)}
    regression_df = query(
        "growth_regression",
        ticker_messages=make_daily_messages("law", tags_by_day)
        + make_daily_messages("short", tags_by_day)
        + make_daily_messages("flat", tags_by_day),
        price_bars=make_daily_bars("law", prices)
        + make_daily_bars("short", prices[:-1])
        + make_daily_bars("flat", [10] * 43),
    )
    assert_rows_equal(
        regression_df,
        [("law", 30, 0.1, 0.2, -0.3, 1.0), ("flat", 30, None, None, None, None)],
    )


def test_crossover_is_traded_only_within_five_days(query):
    # Short vs. long window ratio by day: 6: 4 > 4/5, 7: 1/2 > 4/9, 8: 2/7 < 4/9, 9: 10/7 < 13/8, 20: 11/2 > 2.
    tags_by_day = {
        **dict(enumerate("----+++")),
        7: "-----",
        8: "-",
        9: "+" * 9,
        20: "+",
    }
    bars = make_daily_bars("a", [10] * 6 + [12], 13) + make_daily_bars("a", [10], 26)
    assert_rows_equal(
        query(
            "sentiment_crossovers",
            ticker_messages=make_daily_messages("a", tags_by_day),
            price_bars=bars,
        ),
        [
            ("a", date_at_offset(8), "down", date_at_offset(13), 0.2),
            ("a", date_at_offset(20), "up", None, None),
        ],
    )


def test_position_returns_use_next_bar_and_compound(query):
    messages = make_daily_messages(
        "long", dict(enumerate("++++"))
    ) + make_daily_messages("short", dict(enumerate("---")))
    bars = make_daily_bars("long", [99, 99, 11, 12], 1) + make_daily_bars(
        "short", [99, 13], 2
    )
    assert_rows_equal(
        query("sentiment_signal_returns", ticker_messages=messages, price_bars=bars),
        [(date_at_offset(3), 1, 1, -0.1, 0.9), (date_at_offset(4), 1, 0, 0.2, 1.08)],
    )


def test_rank_correlation_uses_average_rank_for_ties(query):
    # Message ranks are 2.5, 1, 2.5, 4 and volume ranks are 1 to 4. The fifth bar is after all messages.
    bars = [
        make_bar("a", date_at_offset(day), 1, 1, volume=10 * day) for day in range(5)
    ]
    messages = make_daily_messages("a", {0: ".", 2: "+", 3: "..."})
    assert_rows_equal(
        query("activity_volume_correlation", ticker_messages=messages, price_bars=bars),
        [("a", 4, 3 / sqrt(4.5 * 5))],
    )


def test_spike_event_is_anchored_at_next_bar(query):
    bars = make_daily_bars("a", [10], 27) + make_daily_bars("a", [12, 9], 33)
    messages = make_daily_messages("a", {0: ".", 28: "." * 10})
    assert_rows_equal(
        query("spike_event_study", ticker_messages=messages, price_bars=bars),
        [(0, 1, 0.2, 0.2), (1, 1, -0.25, 0.25)],
    )


def test_peer_correlation_requires_ten_overlapping_days(query):
    tags_by_ticker = {
        "a": "+-" * 5,
        "b": "-+" * 5,
        "flat": "+" * 10,
        "short": "+-+" * 3,
    }
    messages = [
        row
        for ticker in tags_by_ticker
        for row in make_daily_messages(ticker, dict(enumerate(tags_by_ticker[ticker])))
    ]
    assert_rows_equal(
        query("peer_sentiment_correlation", ticker_messages=messages),
        [("a", "b", 10, -1.0), ("a", "flat", 10, None), ("b", "flat", 10, None)],
    )
