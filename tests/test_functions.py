"""Tests for column functions on boundary values and synthetic malformed input."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support.rows import make_df
from tickertone.functions import html, numbers, payloads, sentiment, text, times


def assert_function_outputs(spark, column_fn, cases, data_type="string"):
    input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    results = [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_parse_created_at_ignores_utc_offset(spark):
    cases = {
        "Tue, 07 Mar 2017 09:05:00 -0400": datetime(2017, 3, 7, 9, 5),
        "xyz, 7 mAR 2017 9:5:3 -1": datetime(2017, 3, 7, 9, 5, 3),
        "Mon, 29 Feb 2016 23:59:59 -123456": datetime(2016, 2, 29, 23, 59, 59),
        "Sun, 12 Mar 2017 02:30:00 -0000": datetime(2017, 3, 12, 2, 30),
    }
    assert_function_outputs(spark, times.parse_created_at, cases)


def test_parse_created_at_returns_null_for_invalid_input(spark):
    invalid_timestamps = [
        None,
        "",
        "2017-03-07T09:05:00Z",
        "Tue, 07 Mar 2017 09:05:00 +0000",
        "Tue, 07 Mar 2017 09:05:00",
        "Tue, 07 Mar 2017 09:05:00 -1234567",
        "Tue, 07 Mar 2017 09:05:00 -0400\n",
        " Tue, 07 Mar 2017 09:05:00 -0400",
        "Tue,  7 Mar 2017 09:05:00 -0400",
        "Tue, 29 Feb 2017 09:05:00 -0400",
        "Tue, 00 Mar 2017 09:05:00 -0400",
        "Tue, 07 Mrz 2017 09:05:00 -0400",
        "Tue, 07 Mar 0000 09:05:00 -0400",
        "Tue, 07 Mar 2017 24:00:00 -0400",
        "Tue, 07 Mar 2017 09:60:00 -0400",
        "Tue, 07 Mar 2017 23:59:60 -0400",
    ]
    assert_function_outputs(
        spark, times.parse_created_at, dict.fromkeys(invalid_timestamps)
    )


def test_trading_day_starts_at_noon(spark):
    cases = {
        datetime(2017, 3, 12, 11, 59, 59): date(2017, 3, 11),
        datetime(2017, 3, 12, 12): date(2017, 3, 12),
        datetime(2017, 1, 1): date(2016, 12, 31),
    }
    assert_function_outputs(spark, times.trading_day, cases, "timestamp_ntz")


def test_whole_days_round_down(spark):
    assert_function_outputs(
        spark, times.whole_days, {-3600: -1, 0: 0, 86_399: 0, 86_400: 1}, "bigint"
    )


def test_stance_ignores_case_but_not_spaces(spark):
    cases = {
        "BULLISH": "bullish",
        "Bearish": "bearish",
        " bullish": None,
        "": None,
        None: None,
    }
    assert_function_outputs(spark, sentiment.stance_of, cases)


def test_relative_change_is_null_where_undefined(spark):
    cases = {4.0: 0.25, 0.0: None, None: None, math.inf: None, 5e-324: None}
    assert_function_outputs(
        spark, lambda start: numbers.relative_change(start, F.lit(5.0)), cases, "double"
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 6.0), (2.0, 4.0), (3.0, 2.0)], -1.0),
        ([(1.0, 1.0), (2.0, 2.0)], None),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], None),
    ],
)
def test_correlation_requires_three_pairs_and_nonzero_variance(spark, pairs, expected):
    result_df = make_df(spark, pairs, "x double, y double").agg(
        numbers.correlation("x", "y")
    )
    assert result_df.first()[0] == pytest.approx(expected)


def test_strip_removes_only_surrounding_ascii_whitespace(spark):
    assert_function_outputs(
        spark, text.strip, {"\t a b \r": "a b", "\x0b\x0c": "", "\xa0a": "\xa0a"}
    )


def test_words_exclude_cashtags_mentions_urls_and_numbers(spark):
    cases = {
        "$BRK.B won't DROP, @ann: 77 🚀 https://example.invalid/x": [
            "won't",
            "drop",
            "🚀",
        ],
        "déjà\nvu": ["déjà", "vu"],
        None: [],
    }
    assert_function_outputs(spark, text.words, cases)


def test_cashtags_keep_inner_dots_and_dashes(spark):
    cases = {"$BRK.B. or $a-p, $A-P! US$5": ["brk.b", "a-p"], "none": [], None: None}
    assert_function_outputs(spark, text.cashtags, cases)


def test_stream_id_uses_first_element_with_data_id(spark):
    cases = {
        '<div class="a" data-id="12"><p data-id="13">': "12",
        "<DIV DATA-ID = '007'>": "007",
        "<div data-id=12>": "12",
        '<div data-id="it\'s">': "it's",
        '<div data-id=""><p data-id="13">': None,
        '<div data-id><p data-id="13">': None,
        '<div data-idx="1" x-data-id="2"><p data-id="3"/>': "3",
        '<!-- <b data-id="1"> --> data-id="2" <p data-id="3">': "3",
        '<!-- never closed <b data-id="1">': None,
        """<a title='<b data-id="1"> <!--' data-id="2">""": "2",
        """<script>s = '<b data-id="1">'</script> 1 < 2 <p data-id="3">""": "3",
        "<p>nothing</p>": None,
        None: None,
    }
    assert_function_outputs(spark, html.stream_id, cases)


def test_watcher_count_parses_second_line_of_first_matching_link(spark):
    valid_link = '<a class="watchers-top">\n3\n</a>'
    cases = {
        "<a href='#' class='pill watchers-top wide'>\r\n 25,001 \r\n<b>x</b></a>": 25_001,
        '<A CLASS="watchers-top">first\n4<span>': 4,
        '<a class="watchers-top">1 < 2\n7\n</a>': 7,
        '<a title="a > b" class=watchers-top>\n5\n</a>': 5,
        '<a class="watchers-topbar">\n9\n</a><a class="old-watchers-top">\n9\n</a>'
        + valid_link: 3,
        '<span class="watchers-top">\n9\n</span><abbr class="watchers-top">\n9\n'
        + valid_link: 3,
        '<a data-class="watchers-top">\n9\n</a><a class="Watchers-Top">\n9\n</a>'
        + valid_link: 3,
        '<!--<a class="watchers-top">\n9\n</a>-->' + valid_link: 3,
        '<a class="watchers-top">\nn/a\n</a>' + valid_link: None,
        '<a class="watchers-top">9</a>\n9': None,
        '<a class="watchers-top"><b>\n9\n</b></a>': None,
        '<a class="watchers-top">\n21.5\n</a>': None,
        '<a class="watchers-top">\n99999999999999999999\n</a>': None,
        None: None,
    }
    assert_function_outputs(spark, html.watcher_count, cases)


def test_very_long_page_is_fully_parsed(spark):
    filler = '<li class="a" title="b">text</li><!-- c -->' * 50_000
    long_page = filler + '<a data-id="8" class="watchers-top">\n6\n</a>'
    pages_df = make_df(spark, [(long_page,)], "html string")
    parsed_df = pages_df.select(
        html.stream_id(F.col("html")), html.watcher_count(F.col("html"))
    )
    assert tuple(parsed_df.first()) == ("8", 6)


BAD_PAYLOADS = {
    None: "no_payload",
    " ": "no_payload",
    "<html>": "not_a_json_object",
    '[{"messages": []}]': "not_a_json_object",
    '{"messages": [{"id": 1}]': "broken_json",
    '{"messages": [{"id": 1}], "more": tr': "broken_json",
    '{"messages": []} trailing': "broken_json",
    '{"messages": []},{"messages": []}': "broken_json",
    '{"messages": []}]}': "broken_json",
    '{"messages":[{"id":1,"sentiment":{"class":"bullish"}}]}],"x":[1': "broken_json",
    '{"messages": []}],"parts":[{},{"messages": []}': "broken_json",
    '{"messages": []},{"_seal":"0"}]}': "broken_json",
    "{'messages': []}": "broken_json",
    '{"errors": []}': "no_messages_array",
    '{"messages": null}': "no_messages_array",
    '{"messages": {"id": 1}}': "no_messages_array",
}


def test_invalid_payloads_return_null_messages_and_rejection_reason(spark):
    assert_function_outputs(
        spark, payloads.payload_messages, dict.fromkeys(BAD_PAYLOADS)
    )
    assert_function_outputs(spark, payloads.rejection_reason, BAD_PAYLOADS)


def test_malformed_elements_keep_position_without_affecting_valid_ones(spark):
    cases = {
        ' {"messages":\n[]}\n': [],
        '{"messages": [null, 5, [1], {"id": 1}]}': [None, None, None, 1],
        '{"messages": ["{\\"id\\": 1}", {"id": 2.0}]}': [None, None],
        '{"messages": [{"id": "2"}, {"id": 2.5}, {"id": true}, {"ID": 2}]}': [None] * 4,
        '{"messages": [{"sentiment": "up", "likes": {"id": 9}, "id": 3}]}': [3],
    }
    assert_function_outputs(
        spark, lambda payload: payloads.payload_messages(payload)["id"], cases
    )
