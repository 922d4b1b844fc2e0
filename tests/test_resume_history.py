"""Test resume points as of each API call against a pure Python reference implementation."""

import random
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import HOUR, NOON, make_df
from tickertone.defaults import MINING_GAP_THRESHOLD
from tickertone.jobs.mining import backfill_feed
from tickertone.operators.messages import filter_valid_timestamps
from tickertone.operators.ordering import BlockedOrder, get_id_block
from tickertone.operators.resume_history import with_resume_points_as_of
from tickertone.sources.message_store import MessageStore
from tickertone.sources.tables import Tables

STORED_SCHEMA = "ticker string, id bigint, message_time timestamp_ntz, reply_id bigint"


def reference_resume_history(messages, calls):
    for ticker, reply_id in calls:
        visible_rows = (
            row
            for row in messages
            if row[0] == ticker and (row[3] is None or row[3] <= reply_id)
        )
        resume_id = None
        for newer, older in pairwise(sorted(visible_rows, reverse=True)):
            if newer[2] - older[2] >= MINING_GAP_THRESHOLD:
                resume_id = newer[1]
                break
            resume_id = older[1]
        yield ticker, reply_id, resume_id


def random_messages(rng, ticker):
    """Yield message runs with random reply IDs, near-threshold gaps and some out-of-order times."""
    timestamp, reply_id = NOON, None
    for message_id in range(-20, rng.choice([-20, -19, -18, -15, 10, 150])):
        timestamp += HOUR * rng.choice(
            [0, 1, 1, 1, 5, 24, 36, 71, rng.choice([1, 1, 1, 72])]
        )
        reply_id = rng.choice([reply_id, reply_id, None, rng.randrange(30)])
        yield ticker, message_id, timestamp - HOUR * rng.choice(
            [0] * 30 + [80]
        ), reply_id


@pytest.mark.parametrize("block_bits", [0, 4, 40])
def test_resume_points_match_reference_across_block_sizes(spark, block_bits):
    rng = random.Random(block_bits)
    tickers = [f"t{i}" for i in range(80)]
    messages = [row for ticker in tickers for row in random_messages(rng, ticker)]
    calls = [
        (ticker, reply_id)
        for ticker in tickers
        for reply_id in rng.sample(range(-1, 31), 20)
    ]
    timeline_df = make_df(spark, messages, STORED_SCHEMA).withColumn(
        "block", get_id_block(F.col("id"), block_bits)
    )
    calls_df = make_df(spark, calls, "ticker string, reply_id bigint")
    assert_rows_equal(
        with_resume_points_as_of(timeline_df, calls_df, MINING_GAP_THRESHOLD),
        reference_resume_history(messages, calls),
    )


def test_skewed_ticker_adds_no_work_for_short_histories(spark):
    rng = random.Random(1)
    sizes = {
        "long": 700,
        "longer than one span": 65,
        **{f"t{i}": 20 for i in range(150)},
    }
    messages = [
        (
            ticker,
            message_id,
            NOON + 30 * HOUR * message_id,
            rng.choice([None, *range(30)]),
        )
        for ticker, size in sizes.items()
        for message_id in range(size)
    ]
    calls = [(ticker, reply_id) for ticker in sizes for reply_id in range(30)]
    timeline_df = make_df(spark, messages, STORED_SCHEMA).withColumn(
        "block", get_id_block(F.col("id"), 5)
    )
    calls_df = make_df(spark, calls, "ticker string, reply_id bigint")
    spy_options = {"autospec": True, "side_effect": BlockedOrder.with_running}
    with patch.object(BlockedOrder, "with_running", **spy_options) as spy:
        assert_rows_equal(
            with_resume_points_as_of(timeline_df, calls_df, MINING_GAP_THRESHOLD),
            reference_resume_history(messages, calls),
        )
    assert sum(call.args[1].count() for call in spy.call_args_list) < 2 * len(messages)


def test_sample_feed_resume_points_match_reference(spark, sample_data, tmp_path):
    table_names = ["symbol_pages", "feed_replies", "ticker_messages"]
    pages_path, feed_path, history_path = map(
        Tables(spark, sample_data).path, table_names
    )
    log_df = backfill_feed(
        spark, pages_path, feed_path, str(tmp_path), history_path, feed_format="parquet"
    )
    resume_points = log_df.filter("outcome = 'duplicate'")[
        ["ticker", "reply_id", "next_max_id"]
    ].collect()
    stored_df = filter_valid_timestamps(
        MessageStore(spark, str(tmp_path), history_path).read()
    )
    messages = list(
        map(tuple, stored_df[["ticker", "id", "message_time", "reply_id"]].collect())
    )
    assert resume_points == list(
        reference_resume_history(messages, [row[:2] for row in resume_points])
    )
    assert len({row.next_max_id for row in resume_points}) > len(
        {row.ticker for row in resume_points}
    )
