"""Test message counts and sentiment indexes by day, period, market and author."""

from datetime import date
from math import log

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    DAY,
    HOUR,
    NOON,
    SECOND,
    make_daily_bars,
    date_at_offset,
    make_message,
    make_daily_messages,
)

MIDNIGHT = NOON + 12 * HOUR


def test_calendar_day_counts_split_at_midnight_and_ignore_unknown_tags(query):
    messages = [
        make_message("a", 1, "BULLISH", MIDNIGHT - SECOND),
        make_message("a", 2, "Bearish", MIDNIGHT),
        make_message("a", 3, " bullish", NOON + 5 * DAY),
        make_message("a", 4, time="unreadable"),
    ]
    assert_rows_equal(
        query("calendar_day_counts", ticker_messages=messages),
        [("a", date_at_offset(0), 1, 0), ("a", date_at_offset(1), 0, 1)],
    )


def test_class_counts_include_both_classes_for_each_tagged_day(query):
    assert_rows_equal(
        query(
            "class_counts_long",
            ticker_messages=make_daily_messages("a", {0: "+++-", 1: "-.", 2: "."}),
        ),
        [
            ("a", date_at_offset(0), "bullish", 3, 0.75),
            ("a", date_at_offset(0), "bearish", 1, 0.25),
            ("a", date_at_offset(1), "bullish", 0, 0.0),
            ("a", date_at_offset(1), "bearish", 1, 1.0),
        ],
    )


def test_rolling_window_is_null_until_full_and_skips_days_without_messages(query):
    rolling_df = query(
        "sentiment_rolling",
        ticker_messages=make_daily_messages("a", {0: "++", 1: "-", 9: "+", 30: "-"}),
    )
    assert_rows_equal(
        rolling_df.filter("window_days = 3").drop("ticker", "window_days"),
        [
            (date_at_offset(0), None, None, None),
            (date_at_offset(1), None, None, None),
            (date_at_offset(9), 3, 1, log(4 / 2)),
            (date_at_offset(30), 1, 2, log(2 / 3)),
        ],
    )
    assert_rows_equal(
        rolling_df.groupBy("window_days").agg({"sentiment": "count"}),
        [(1, 4), (3, 2), (7, 0)],
    )


def test_rollup_assigns_monday_morning_to_previous_week(query):
    messages = [
        make_message("a", 1, "bullish", NOON - SECOND, "Ann"),
        make_message("a", 2, "bullish", NOON, "ann"),
        make_message("a", 3, "bearish", NOON, None),
    ]
    assert_rows_equal(
        query("sentiment_rollup", ticker_messages=messages).drop("ticker"),
        [
            ("week", date_at_offset(-7), 1, 0, log(2), 1, 1),
            ("week", date_at_offset(0), 1, 1, 0.0, 1, 1),
            ("month", date(2016, 3, 1), 2, 1, log(3 / 2), 2, 1),
            ("year", date(2016, 1, 1), 2, 1, log(3 / 2), 2, 1),
        ],
    )


def test_market_sentiment_deduplicates_cross_posts(query):
    messages = (
        make_daily_messages("up", {0: "+"})
        + make_daily_messages("tied", {0: "+-"})
        + make_daily_messages("down", {0: "+--"})
    )
    assert_rows_equal(
        query("market_sentiment", ticker_messages=messages),
        [(date_at_offset(0), 1, 2, log(2 / 3), 3, 1, 1)],
    )


def test_previous_rank_can_be_outside_top_ten(query):
    messages = [
        row for ticker in "abcdefghij" for row in make_daily_messages(ticker, {0: "+"})
    ]
    messages += make_daily_messages(
        "k", {0: "+", 1: "--", 3: "+"}
    ) + make_daily_messages("new", {1: "+"})
    trending_df = query("trending_tickers", ticker_messages=messages)
    first_day_rows = [
        (date_at_offset(0), rank, ticker, 1, log(2), None)
        for rank, ticker in enumerate("abcdefghij", 1)
    ]
    assert_rows_equal(
        trending_df,
        [
            *first_day_rows,
            (date_at_offset(1), 1, "k", 2, -log(3), 11),
            (date_at_offset(1), 2, "new", 1, log(2), None),
            (date_at_offset(3), 1, "k", 1, log(2), None),
        ],
    )


def test_prediction_is_scored_only_if_market_opens_within_five_days(query):
    messages = [
        *make_daily_messages("a", {0: "++"}),
        make_message("a", 5, "bearish", author="ANN"),
        make_message("a", 6, "bearish", NOON - 4 * DAY, "in time"),
        make_message("a", 7, "bearish", NOON - 5 * DAY, "too early"),
        make_message("a", 8, author=None),
    ]
    assert_rows_equal(
        query(
            "author_hit_rates",
            ticker_messages=messages,
            price_bars=make_daily_bars("a", [10] * 6 + [12], 1),
        ),
        [("ann", 3, 2, 2 / 3, 0.2 / 3), ("in time", 1, 0, 0.0, -0.2)],
    )


def test_correct_prediction_raises_author_weight_from_day_after_outcome(query):
    messages = [
        *make_daily_messages("a", {0: "+", 7: "+", 8: "+"}),
        make_message("a", 9, "bearish", NOON + 8 * DAY, None),
    ]
    bars = make_daily_bars("a", [10] * 6 + [12], 1)
    assert_rows_equal(
        query(
            "skill_weighted_sentiment", ticker_messages=messages, price_bars=bars
        ).drop("ticker"),
        [
            (date_at_offset(0), 1.0, 0.0, log(2)),
            (date_at_offset(7), 1.0, 0.0, log(2)),
            (date_at_offset(8), 4 / 3, 1.0, log(7 / 6)),
        ],
    )


def test_stance_changes_ignore_untagged_messages(query):
    messages = [
        *make_daily_messages("a", {0: "+.", 1: "+", 2: "-"}),
        make_message("a", 9, "BULLISH", NOON + DAY, "Ann"),
    ]
    assert_rows_equal(
        query("author_stance_changes", ticker_messages=messages),
        [
            ("a", 3, "ann", "bearish", 2, 172_800),
            ("a", 9, "ann", "bullish", 1, -86_400),
        ],
    )


def test_one_vote_sentiment_uses_latest_tagged_message_per_author_and_day(query):
    messages = [
        *make_daily_messages("a", {0: "++-."}),
        make_message("a", 8, "bearish", author="bo"),
        make_message("a", 9, author=None),
    ]
    assert_rows_equal(
        query("one_vote_sentiment", ticker_messages=messages),
        [("a", date_at_offset(0), 0, 2, -log(3), 4)],
    )


def test_spike_requires_ten_messages_triple_baseline_and_four_weeks_of_history(query):
    messages = [
        *make_daily_messages("exact", {0: "." * 112, 28: "." * 12}),
        *make_daily_messages("short of it", {0: "." * 113, 28: "." * 12}),
        *make_daily_messages("young", {0: ".", 27: "." * 12}),
        *make_daily_messages("woken", {0: ".", 29: "." * 10, 99: "." * 9}),
    ]
    assert_rows_equal(
        query("activity_spikes", ticker_messages=messages),
        [
            ("exact", date_at_offset(28), 12, 4.0, 3.0),
            ("woken", date_at_offset(29), 10, 0.0, None),
        ],
    )


def test_intraday_profile_covers_all_hours_in_three_market_phases(query):
    tags_and_offsets = [
        (None, -SECOND),
        ("bullish", 0 * HOUR),
        ("bearish", 0 * HOUR),
        ("bullish", 8 * HOUR),
    ]
    messages = [
        make_message("a", i, tag, NOON + offset)
        for i, (tag, offset) in enumerate(tags_and_offsets)
    ]
    profile_df = query("intraday_profile", ticker_messages=messages).drop("ticker")
    assert profile_df.count() == 24
    assert_rows_equal(
        profile_df.filter("messages > 0 OR hour_of_day = 19"),
        [
            (11, "pre_trade", 1, 0, 0, 0.25),
            (12, "trading", 2, 1, 1, 0.5),
            (19, "trading", 0, 0, 0, 0.0),
            (20, "after_close", 1, 1, 0, 0.25),
        ],
    )
