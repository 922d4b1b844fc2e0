"""Tests for gap detection and resume points at exact threshold boundaries."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import DAY, HOUR, NOON, SECOND, make_message, make_messages_df
from tickertone.defaults import (
    HISTORY_BREAK_THRESHOLD,
    MINING_GAP_THRESHOLD,
    UNUSUAL_GAP_THRESHOLD,
)
from tickertone.operators import gaps
from tickertone.operators.ordering import ID_BLOCK_BITS, get_id_block


@pytest.fixture(params=[1, 2**ID_BLOCK_BITS], ids=["inside a block", "between blocks"])
def step(request, monkeypatch):
    def with_fixed_block(df, *_):
        return df.withColumn("block", get_id_block(F.col("id")))

    monkeypatch.setattr(gaps, "with_id_block", with_fixed_block)
    return request.param


def make_message_histories(spark, id_step, **offsets_by_ticker):
    rows = [
        make_message(ticker, i * id_step, time=NOON + offset)
        for ticker, offsets in offsets_by_ticker.items()
        for i, offset in enumerate([0 * DAY, *offsets], start=1)
    ]
    return make_messages_df(spark, rows)


def test_resume_point_is_first_message_after_latest_gap(spark, step):
    messages_df = make_message_histories(
        spark,
        step,
        single=[],
        almost=[3 * DAY - SECOND],
        exact=[3 * DAY],
        backwards=[-9 * DAY],
        twice=[4 * DAY, 8 * DAY, 9 * DAY],
    )
    assert_rows_equal(
        gaps.resume_points(gaps.timeline(messages_df), MINING_GAP_THRESHOLD),
        [
            ("single", None, None, "single"),
            ("almost", step, NOON, "oldest"),
            ("exact", 2 * step, NOON + 3 * DAY, "gap"),
            ("backwards", step, NOON, "oldest"),
            ("twice", 3 * step, NOON + 8 * DAY, "gap"),
        ],
    )


@pytest.mark.parametrize("timeline", [gaps.timeline, gaps.fine_timeline])
def test_usable_history_starts_after_gap_over_100_whole_days(spark, step, timeline):
    messages_df = make_message_histories(
        spark, step, kept=[101 * DAY - SECOND], cut=[101 * DAY, 102 * DAY]
    )
    assert_rows_equal(
        gaps.find_usable_windows(timeline(messages_df), HISTORY_BREAK_THRESHOLD),
        [
            ("kept", NOON, NOON + 101 * DAY - SECOND, False, 2),
            ("cut", NOON + 101 * DAY, NOON + 102 * DAY, True, 2),
        ],
    )


def test_pairwise_scan_misses_gap_between_pairs(spark, step):
    messages_df = make_message_histories(
        spark, step, between=[2 * DAY, 2 * DAY + HOUR], inside=[HOUR, 3 * DAY]
    )
    assert_rows_equal(
        gaps.compare_pause_scans(messages_df, UNUSUAL_GAP_THRESHOLD),
        [("between", 3, step, None, 2 * step), ("inside", 3, step, 3 * step, 3 * step)],
    )


def test_both_scans_match_reference_implementation(spark, step):
    # Synthetic data: timestamps are out of order, and about a third are unparseable (None).
    rng, id_step = random.Random(2), step // 4 or 1
    histories = {
        f"t{i}": {
            n
            * id_step: (
                NOON + rng.randint(n - 3, n) * DAY / 2 if rng.randrange(3) else None
            )
            for n in rng.sample(range(-size, size), size)
        }
        for i, size in enumerate([1, 2, 3, 4, 5, 8, 13, 40] * 25)
    }

    def compute_expected_row(ticker, times):
        valid_ids = sorted((key for key in times if times[key]), reverse=True)
        gap_flags = [
            (newer, times[newer] - times[older] >= UNUSUAL_GAP_THRESHOLD)
            for newer, older in pairwise(valid_ids)
        ]
        gap_ids = (
            next((key for key, is_gap in gap_flags[::stride] if is_gap), None)
            for stride in (2, 1)
        )
        return ticker, len(times), min(times), *gap_ids

    rows = [
        make_message(ticker, key, time=time)
        for ticker in histories
        for key, time in histories[ticker].items()
    ]
    expected = [compute_expected_row(*history) for history in histories.items()]
    assert sum(row[3] not in (None, row[4]) for row in expected) > 10
    assert_rows_equal(
        gaps.compare_pause_scans(make_messages_df(spark, rows), UNUSUAL_GAP_THRESHOLD),
        expected,
    )


def test_resume_points_with_sampled_blocks_match_reference_implementation(spark):
    rng, rows, expected = random.Random(2), [], []
    for i, size in enumerate([1, 2, 3, 40, 600, 900, *rng.choices(range(2, 30), k=40)]):
        ticker, history, time = f"t{i}", [], NOON
        for message_id in sorted(rng.sample(range(-5000, 5000), size)):
            time += rng.choices(
                [HOUR, -DAY, MINING_GAP_THRESHOLD - SECOND, MINING_GAP_THRESHOLD],
                [20, 2, 1, 1],
            )[0]
            history.append((message_id, time))
        gap_ends = [
            curr
            for prev, curr in pairwise(history)
            if curr[1] - prev[1] >= MINING_GAP_THRESHOLD
        ]
        resume_point = (*gap_ends[-1], "gap") if gap_ends else (*history[0], "oldest")
        expected.append(
            (ticker, *(resume_point if size > 1 else (None, None, "single")))
        )
        rows += [
            make_message(ticker, message_id, time=time) for message_id, time in history
        ]
    timeline_df = gaps.timeline(make_messages_df(spark, rows))
    assert_rows_equal(gaps.resume_points(timeline_df, MINING_GAP_THRESHOLD), expected)


def test_rolled_up_summaries_match_coarse_block_summaries(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-300, 300), 250)
    messages_df = make_messages_df(
        spark,
        [make_message(rng.choice("aab"), n, time=NOON + n * DAY / 2) for n in ids],
    )
    fine_df, coarse_df = (
        gaps.summarise_blocks(
            gaps.timeline(messages_df, block=get_id_block(F.col("id"), bits)),
            MINING_GAP_THRESHOLD,
        )
        for bits in (3, 6)
    )
    assert_rows_equal(
        gaps.roll_up_summaries(fine_df, MINING_GAP_THRESHOLD, bits=3), coarse_df
    )
