"""Test price queries at series, study period and trading day boundaries."""

from datetime import date
from math import log

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    DAY,
    NOON,
    SECOND,
    make_bar,
    make_daily_bars,
    date_at_offset,
    make_message,
    make_daily_messages,
)

AFTER_STUDY = date(2017, 6, 22)


def test_forward_returns_use_bar_offsets_and_are_null_without_open_or_close(query):
    bars = [
        *make_daily_bars("A", [11, 12]),
        make_bar("a", date_at_offset(4), 0, 15),
        make_bar("a", AFTER_STUDY, 10, 99),
    ]
    null_rows = [
        ("a", date_at_offset(day), horizon, None)
        for day in (1, 4)
        for horizon in (1, 2, 7)
    ]
    assert_rows_equal(
        query("forward_growth", price_bars=bars),
        [
            ("a", date_at_offset(0), 1, 0.2),
            ("a", date_at_offset(0), 2, 0.5),
            ("a", date_at_offset(0), 7, None),
            *null_rows,
        ],
    )


def test_recent_forward_returns_cover_five_bars_with_last_two_null(query):
    assert_rows_equal(
        query(
            "growth_tail",
            price_bars=make_daily_bars("a", range(10, 16)) + make_daily_bars("b", [7]),
        ),
        [
            ("a", date_at_offset(1), 10.0, 11.0, 0.3),
            ("a", date_at_offset(2), 10.0, 12.0, 0.4),
            ("a", date_at_offset(3), 10.0, 13.0, 0.5),
            ("a", date_at_offset(4), 10.0, 14.0, None),
            ("a", date_at_offset(5), 10.0, 15.0, None),
            ("b", date_at_offset(0), 10.0, 7.0, None),
        ],
    )


def test_next_day_delta_falls_back_to_current_delta_on_last_bar(query):
    bars = [
        *make_daily_bars("a", [11]),
        make_bar("a", date_at_offset(1), 0, 5),
        *make_daily_bars("a", [8], 2),
        make_bar("b", date_at_offset(0), 4, 5),
    ]
    assert_rows_equal(
        query("next_day_delta", price_bars=bars),
        [
            ("a", date_at_offset(0), 0.1, None),
            ("a", date_at_offset(1), None, -0.2),
            ("a", date_at_offset(2), -0.2, -0.2),
            ("b", date_at_offset(0), 0.25, 0.25),
        ],
    )


def test_market_closures_neither_count_as_missing_nor_split_gaps(query):
    market_bars = make_daily_bars("m", [1, 1]) + make_daily_bars("m", [1, 1, 1], 4)
    bars = market_bars + make_daily_bars("a", [1]) + make_daily_bars("A", [1], 5)
    assert_rows_equal(
        query("missing_price_days", price_bars=bars),
        [("a", date_at_offset(1), date_at_offset(4), 2)],
    )


def test_last_day_has_neutral_sentiment_but_retains_counts(query):
    tables = {
        "price_bars": make_daily_bars("A", [1, 1, 1]),
        "ticker_messages": make_daily_messages("a", {0: "++", 2: "-"}),
    }
    assert_rows_equal(
        query("price_sentiment_lookup", **tables),
        [
            ("a", date_at_offset(0), 2, 0, log(3)),
            ("a", date_at_offset(1), None, None, None),
            ("a", date_at_offset(2), 0, 1, 0.0),
        ],
    )


def test_asof_join_uses_only_messages_before_noon_on_bar_date(query):
    messages = [
        *make_daily_messages("a", {0: "+", 3: "-"}),
        make_message("a", 9, time=NOON + DAY - SECOND),
    ]
    bars = make_daily_bars("a", [1, 1]) + make_daily_bars("a", [1], 5)
    assert_rows_equal(
        query("sentiment_asof_bars", price_bars=bars, ticker_messages=messages),
        [
            ("a", date_at_offset(0), None, None, None),
            ("a", date_at_offset(1), date_at_offset(0), log(3), 1),
            ("a", date_at_offset(5), date_at_offset(3), -log(2), 2),
        ],
    )


def test_reverted_price_corrections_are_excluded(query):
    bars = [
        make_bar("a", date_at_offset(day), 10, close, fetch_id=fetch_id)
        for day, versions in enumerate([(10, 99, 11), (10, 12, 10)])
        for fetch_id, close in enumerate(versions, 1)
    ]
    assert_rows_equal(
        query("price_corrections", price_bars=bars),
        [("a", date_at_offset(0), 1, 3, 10.0, 11.0, 0.1)],
    )


def test_study_date_range_is_inclusive(query):
    start_date = date(2015, 6, 1)
    end_date = date(2017, 6, 21)
    bars = [
        make_bar("A", bar_date, 1, 2)
        for bar_date in (start_date - DAY, start_date, end_date, AFTER_STUDY)
    ]
    bars.append(make_bar("a", end_date, 3, float("inf"), fetch_id=2))
    assert_rows_equal(
        query("price_range_scan", price_bars=bars),
        [("a", start_date, 1.0, 2.0), ("a", end_date, 3.0, None)],
    )


def test_price_range_spans_last_long_gap_to_latest_message(query):
    messages = make_daily_messages(
        "a", {0: ".", 101: ".", 103: "."}
    ) + make_daily_messages("single", {101: "+"})
    bars = make_daily_bars("a", [1] * 5, 100) + make_daily_bars("single", [1], 101)
    filtered_df = query(
        "price_range_from_messages", price_bars=bars, ticker_messages=messages
    )
    assert_rows_equal(
        filtered_df.select("ticker", "bar_date"),
        [("a", date_at_offset(n)) for n in (101, 102, 103)],
    )
