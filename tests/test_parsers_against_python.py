"""Timestamp, JSON and HTML parsing match Python's standard library parsers on fuzzed input."""

import json
import random
import re
from datetime import datetime
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from tests.support.rows import make_df
from tickertone.functions import html, payloads, times

NUM_CASES = 3000


@pytest.fixture
def rng():
    return random.Random(11)


def mutate_text(text, rng, alphabet):
    """Return the text with up to two characters randomly inserted, replaced or deleted."""
    for _ in range(rng.randint(0, 2)):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def assert_matches_python(spark, texts, spark_parser, python_parser):
    expected = {text: python_parser(text) for text in texts}
    assert 0 < sum(value is None for value in expected.values()) < len(expected)
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(input_df.select("text", spark_parser(F.col("text"))).collect()) == expected
    )


def test_timestamp_parsing_matches_python(spark, rng):
    def make_random_timestamp():
        date_part = f"{rng.randint(0, 32)} {rng.choice(['Feb', 'jun', 'DEC'])} {rng.choice([1900, 2016])}"
        time_part = f"{rng.randint(0, 24)}:{rng.randint(0, 60)}:{rng.randint(0, 59):02}"
        return mutate_text(f"Tue, {date_part} {time_part} -0400", rng, "019 :-T")

    def parse_in_python(text):
        match = re.fullmatch(r"[A-Za-z]{3}, (\d+ \w+ \d{4} [\d:]+) -\d{1,6}", text)
        try:
            return match and datetime.strptime(match[1], "%d %b %Y %H:%M:%S")
        except ValueError:
            return None

    assert_matches_python(
        spark,
        [make_random_timestamp() for _ in range(NUM_CASES)],
        times.parse_created_at,
        parse_in_python,
    )


def test_payload_parsing_matches_python(spark, rng):
    edge_cases = [2**63, 1.5, "7", "", True, None, [], [1], {}, {"id": 3}, '{"id": 9}']

    def make_random_payload():
        tags = [{"class": "up"}] * 20 + edge_cases
        ids = [5] * 20 + edge_cases
        elements = [
            {"sentiment": rng.choice(tags), "id": rng.choice(ids)}
            for _ in range(rng.randint(0, 2))
        ]
        elements += rng.sample(edge_cases, rng.randint(0, 1))
        return mutate_text(
            json.dumps({"messages": elements, "more": True}), rng, '{}[],:" 1'
        )

    def extract_id(element):
        value = element.get("id") if isinstance(element, dict) else None
        return value if type(value) is int and value < 2**63 else None

    def parse_in_python(text):
        try:
            elements = json.loads(text)["messages"]
        except (KeyError, TypeError, ValueError):
            return None
        return list(map(extract_id, elements)) if isinstance(elements, list) else None

    texts = [make_random_payload() for _ in range(NUM_CASES)]
    assert_matches_python(
        spark,
        texts,
        lambda text: payloads.payload_messages(text)["id"],
        parse_in_python,
    )


class StartTagParser(HTMLParser):
    """Collect each start tag in a page, with its attributes and the text up to the next markup."""

    def __init__(self, page):
        super().__init__()
        self.found, self.text = [], []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.text = []
        self.found.append((tag, dict(attrs), self.text))

    def handle_endtag(self, _):
        self.text = []

    handle_comment = handle_endtag

    def handle_data(self, data):
        self.text.append(data)


@pytest.fixture
def pages(rng):
    fragments = [
        *(
            '<div data-id="1">',
            "<p data-id='2' x>",
            '<b data-idx="3">',
            '<i data-id="">',
        ),
        *(
            '<a class="watchers-top">',
            "<a href='>' class='x watchers-top'>",
            "<a>",
            "</a>",
        ),
        *(
            '<a class="watchers-topx">',
            '<span class="watchers-top">',
            "<a title=' data-id=9'>",
        ),
        *("<!-- ", "-->", "<script>", "</script>", " < ", "\n", "1,234", "\n 55 \n"),
    ]
    closing_tags = "--></script>"
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) + closing_tags
        for _ in range(NUM_CASES)
    ]


def test_stream_id_parsing_matches_python(spark, pages):
    def parse_in_python(page):
        ids = [
            attrs["data-id"]
            for _, attrs, _ in StartTagParser(page).found
            if "data-id" in attrs
        ]
        return ids[0] or None if ids else None

    assert_matches_python(spark, pages, html.stream_id, parse_in_python)


def test_watcher_count_parsing_matches_python(spark, pages):
    def parse_in_python(page):
        texts = [
            "".join(text)
            for tag, attrs, text in StartTagParser(page).found
            if tag == "a" and "watchers-top" in attrs.get("class", "").split()
        ]
        try:
            return int(texts[0].split("\n")[1].replace(",", ""))
        except (IndexError, ValueError):
            return None

    assert_matches_python(spark, pages, html.watcher_count, parse_in_python)
