"""Tests that sketch-based estimates stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support.rows import NOON, SECOND, make_message, write_data_folder
from tickertone.plans import authors, coverage


@pytest.fixture(scope="module")
def posts():
    """Return (ticker, time, author) tuples with many rare authors and a few frequent ones."""
    rng = random.Random(9)
    frequent_authors = (
        ["Big"] * 6 + ["big"] * 6 + ["edge"] * 5 + ["small"] * 3 + [""] * 7 + [None] * 3
    )
    rows = []
    for ticker, message_count in {
        "hot": 60_000,
        "medium": 400,
        "tiny": 2,
        "single": 1,
    }.items():
        time = NOON
        for _ in range(message_count):
            time += int(rng.expovariate(1 / 200) - 20) * SECOND
            author = (
                rng.choice(frequent_authors)
                if rng.random() < 0.3
                else f"u{rng.randrange(50_000)}"
            )
            rows.append((ticker, None if rng.random() < 0.01 else time, author))
    return rows


@pytest.fixture(scope="module")
def data_dir(spark, posts, tmp_path_factory):
    messages = [
        make_message(ticker, i * 500_000, time=time, author=author)
        for i, (ticker, time, author) in enumerate(posts)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("estimates"), ticker_messages=messages
    )


def test_distinct_authors_within_error_bounds(spark, posts, data_dir):
    authors_by_group = defaultdict(list)
    for ticker, time, author in posts:
        if time and author is not None:
            for period in ("all", f"{time:%Y-%m}"):
                authors_by_group[ticker, period].append(author.lower())
    rows = authors.approx_distinct_authors(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(authors_by_group)
    for ticker, period, message_count, estimate in rows:
        assert message_count == len(authors_by_group[ticker, period])
        assert estimate == pytest.approx(
            len(set(authors_by_group[ticker, period])), rel=0.03
        )


def test_heavy_hitter_authors_within_error_bounds(spark, posts, data_dir):
    counts = Counter(
        (ticker, author.lower()) for ticker, _, author in posts if author is not None
    )
    totals = Counter(ticker for ticker, _ in counts.elements())
    shares = {
        key: count / totals[key[0]]
        for key, count in counts.items()
        if totals[key[0]] > 100
    }
    rows = authors.approx_heavy_authors(spark, data_dir).collect()
    heavy_hitters = {row[:2] for row in rows}
    assert ("hot", "") in heavy_hitters
    assert {key for key, share in shares.items() if share >= 0.05} <= heavy_hitters
    for ticker, author, estimate, total in rows:
        assert shares[ticker, author] >= 0.04
        assert total == totals[ticker]
        assert abs(estimate - counts[ticker, author]) <= 0.004 * total


def test_gap_quantiles_within_error_bounds(spark, posts, data_dir):
    rows = coverage.approx_gap_quantiles(spark, data_dir).collect()
    assert {row["ticker"] for row in rows} == {"hot", "medium", "tiny"}
    for row in rows:
        times = [time for ticker, time, _ in posts if ticker == row["ticker"] and time]
        gaps = sorted((curr - prev) // SECOND for prev, curr in pairwise(times))
        assert (row["pauses"], row["longest"]) == (len(gaps), gaps[-1])
        rank_tolerance = 0.001 * len(gaps) + 1
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(gaps, row[column]) + 1
            max_rank = bisect_right(gaps, row[column])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(gaps)
                <= max_rank + rank_tolerance
            )
