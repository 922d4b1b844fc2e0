"""The stop-on-duplicate rule matches a sequential reference implementation."""

import json
import random

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    element,
    make_df,
    make_message,
    make_messages_df,
    make_reply,
)
from tickertone.operators import feed
from tickertone.operators.catch_up import read_until_duplicate
from tickertone.sources import schemas


def make_deliveries_df(spark, replies):
    return feed.explode_deliveries(
        feed.decode_replies(make_df(spark, replies, schemas.FEED_REPLIES))
    )


def reference_deliveries(replies, stored_messages):
    seen_keys = {(row["ticker"], row["id"]) for row in stored_messages}
    for reply in sorted(replies, key=lambda row: row["reply_id"]):
        for pos, message in enumerate(json.loads(reply["payload"])["messages"]):
            if message and message["id"] is not None and message["sentiment"]:
                key = (reply["ticker"].lower(), message["id"])
                yield (*key, reply["reply_id"], pos, key in seen_keys)
                if key in seen_keys:
                    break
                seen_keys.add(key)


def assert_follows_stop_rule(spark, replies, stored_messages, block_bits):
    result_df = read_until_duplicate(
        make_deliveries_df(spark, replies),
        make_messages_df(spark, stored_messages),
        block_bits,
    )
    assert_rows_equal(
        result_df.select("ticker", "id", "reply_id", "pos", "is_duplicate"),
        reference_deliveries(replies, stored_messages),
    )


@pytest.mark.parametrize("block_bits", [5, 16], ids=["many blocks", "one block"])
def test_stop_rule_with_overlapping_message_ids(spark, block_bits):
    rng = random.Random(2)

    def make_random_element():
        tagged = element(
            2**62 + rng.randrange(120), rng.choice(["bullish", "", "other"])
        )
        return rng.choice(
            [tagged] * 7 + [None, element(None), {**tagged, "sentiment": None}]
        )

    replies = [
        make_reply(
            reply_id,
            rng.choice("aAb"),
            [make_random_element() for _ in range(rng.randint(0, 7))],
        )
        for reply_id in rng.sample(range(128), 90)
    ]
    stored_messages = [
        make_message("a", 2**62 + offset, tag=None) for offset in range(0, 120, 15)
    ]
    assert_follows_stop_rule(spark, replies, stored_messages, block_bits)


def test_stop_rule_with_long_chain_of_dependent_replies(spark):
    replies = [make_reply(n, "a", [element(n), element(n + 1)]) for n in range(1, 3000)]
    assert_follows_stop_rule(spark, replies, [], block_bits=10)
