"""End-to-end tests for the mining jobs, from landed files to the message store."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.files import read_output_lines
from tests.support.rows import (
    DAY,
    NOON,
    element,
    make_message,
    make_page_snapshot,
    make_reply,
    write_json,
    write_parquet,
)
from tickertone.jobs import mining
from tickertone.sources import schemas
from tickertone.sources.message_store import MessageStore

# The payload of reply 3 is deliberately truncated.
REPLIES = [
    make_reply(
        2, "a", [element(9, "bearish", body="second"), element(8, time=NOON + 5 * DAY)]
    ),
    make_reply(
        1,
        "A",
        [element(9, time=NOON + 5 * DAY), element(7, None), element(1), element(0)],
    ),
    make_reply(3, "a", '{"messages": [{"id": 4, "sentiment": {"class": "bullish"}}'),
    make_reply(4, "b", [element(9, "")], max_id=5),
]


@pytest.fixture
def feed(tmp_path):
    return write_json(tmp_path / "feed.json", REPLIES * 2)


@pytest.fixture
def history(spark, tmp_path):
    return write_parquet(
        tmp_path / "history", [make_message("a", 1, None)], schemas.TICKER_MESSAGES
    )


@pytest.fixture
def pages(spark, tmp_path):
    snapshots = [
        make_page_snapshot(1, "A"),
        make_page_snapshot(2, "b"),
        make_page_snapshot(3, "b", stream=""),
    ]
    return write_parquet(tmp_path / "pages", snapshots, schemas.SYMBOL_PAGES)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def read_stored_keys(spark, store_path):
    return MessageStore(spark, store_path).read().select("ticker", "id")


def test_ingest_keeps_first_tagged_delivery_and_is_idempotent(
    spark, feed, history, store
):
    for _ in range(2):
        result_df = mining.ingest_feed(spark, feed, store, import_from=history)
        assert_rows_equal(
            result_df.select("ticker", "id", "sentiment_class", "reply_id"),
            [
                ("a", 0, "bullish", 1),
                ("a", 1, None, None),
                ("a", 8, "bullish", 2),
                ("a", 9, "bullish", 1),
                ("b", 9, "", 4),
            ],
        )
    assert_rows_equal(
        mining.quarantine_table(spark, store)
        .read()
        .select("reply_id", "reason", "payload"),
        [(3, "broken_json", REPLIES[2]["payload"])],
    )


def test_malformed_records_are_quarantined_once(spark, store, tmp_path):
    feed_path = write_json(
        tmp_path / "feed.json", [make_reply(1, None, [element(1)]), REPLIES[3]]
    )
    with open(feed_path, "a") as file:
        file.write("deliberately not JSON")
    for _ in range(2):
        assert_rows_equal(
            mining.ingest_feed(spark, feed_path, store).select("ticker", "id"),
            [("b", 9)],
        )
    quarantined_df = (
        mining.quarantine_table(spark, store).read().select("reply_id", "reason")
    )
    assert_rows_equal(quarantined_df, [(1, "torn_record"), (None, "torn_record")])


def test_decode_keeps_untagged_messages_and_respects_cursor(spark, feed, tmp_path):
    decoded_df = mining.decode_feed(spark, feed, str(tmp_path))
    assert_rows_equal(
        decoded_df.select("reply_id", "pos", "id"),
        [(1, 0, 9), (1, 1, 7), (1, 2, 1), (1, 3, 0), (2, 0, 9), (2, 1, 8)],
    )
    assert mining.quarantine_table(spark, str(tmp_path)).read().count() == 1


def test_ingest_until_duplicate_reports_early_stops_and_is_idempotent(
    spark, feed, history, store
):
    for _ in range(2):
        ingested_df = mining.ingest_until_duplicate(spark, feed, store, history)
        assert_rows_equal(ingested_df, [("a", 9, 1, 0, "bullish"), ("b", 9, 4, 0, "")])
    assert_rows_equal(read_stored_keys(spark, store), [("a", 9), ("b", 9)])
    assert_rows_equal(
        mining.early_stops_table(spark, store).read(), [(1, "a", 2, 1), (2, "a", 0, 9)]
    )


def test_scrape_skips_tickers_without_stream(
    spark, feed, history, pages, store, tmp_path, caplog
):
    list_path = tmp_path / "tickers.txt"
    list_path.write_bytes(b"A\r\n\r\n b\r\na\r\nnone")
    skipped_rows = [("b", None, 0, 0, None), ("none", None, 0, 0, None)]
    for existing_count, inserted_count in [(1, 3), (4, 0)]:
        summary_df = mining.scrape_round(
            spark, str(list_path), pages, feed, store, history
        )
        expected = [("a", "7", existing_count, inserted_count, 8), *skipped_rows]
        assert_rows_equal(summary_df, expected)
    assert "without a stream: 2, listed in" in caplog.text
    assert sorted(
        read_output_lines(tmp_path / "store/_reports/tickers_without_stream")
    ) == ["b", "none"]
    assert_rows_equal(mining.resume_points_table(spark, store).read(), expected)
    assert_rows_equal(read_stored_keys(spark, store), [("a", 0), ("a", 8), ("a", 9)])


def test_scrape_reports_all_tickers_without_stream(
    spark, feed, pages, store, tmp_path, caplog
):
    unmatched_tickers = [f"stray{n:04d}" for n in range(1000)]
    (tmp_path / "tickers.txt").write_text("\n".join(unmatched_tickers))
    mining.scrape_round(spark, str(tmp_path / "tickers.txt"), pages, feed, store)
    assert (
        sorted(read_output_lines(tmp_path / "store/_reports/tickers_without_stream"))
        == unmatched_tickers
    )
    assert "without a stream: 1000," in caplog.text


def test_ingest_seq_follows_call_order_when_timestamps_tie(
    spark, history, store, tmp_path
):
    batches = [{8: [4, 5], 7: [3, 2]}, {1: [6]}]
    for index, batch in enumerate(batches):
        replies = [
            make_reply(reply_id, "a", list(map(element, ids)))
            for reply_id, ids in batch.items()
        ]
        mining.ingest_feed(
            spark, write_json(tmp_path / f"{index}.json", replies), store, history
        )
    stored_rows = MessageStore(spark, store).read().orderBy("ingest_seq").collect()
    assert [row.id for row in stored_rows] == [1, 3, 2, 4, 5, 6]
    assert len({row.ingest_seq for row in stored_rows}) == 6


def test_backfill_replays_landed_calls(spark, pages, store, tmp_path):
    def make_elements(*days):
        return [element(day, time=NOON + day * DAY) for day in days]

    # There are gaps before days 10 and 20. The second call fills the more recent gap.
    messages = [
        make_message("a", day, time=NOON + day * DAY) for day in (1, 10, 12, 20)
    ]
    history_path = write_parquet(tmp_path / "stored", messages, schemas.TICKER_MESSAGES)
    replies = [
        make_reply(1, "A", make_elements(22, 21)),
        make_reply(2, "a", make_elements(18, 16, 14, 12, 11), max_id=21),
        make_reply(3, "a", "<html>", max_id=10),
        make_reply(4, "a", make_elements(9), max_id=10),
        make_reply(5, "a", [], run_id=2),
        make_reply(6, "a", make_elements(8), run_id=2),
        make_reply(7, "b", make_elements(1), run_id=3),
    ]
    feed_path = write_json(tmp_path / "calls.json", replies * 2)
    for _ in range(2):
        assert_rows_equal(
            mining.backfill_feed(spark, pages, feed_path, store, history_path, calls=3),
            [
                ("a", 1, 1, 1, None, 2, "continued", 21, None),
                ("a", 1, 2, 2, 21, 3, "duplicate", 10, None),
                ("a", 1, 3, 3, 10, 0, "bad", 10, "budget"),
                ("a", 1, 4, 4, 10, 0, "over_budget", None, None),
                ("a", 2, 1, 5, None, 0, "empty", None, "empty_page"),
                ("a", 2, 2, 6, None, 0, "after_end", None, None),
            ],
        )
    assert_rows_equal(
        read_stored_keys(spark, store),
        [("a", message_id) for message_id in (22, 21, 18, 16, 14)],
    )


def test_backfill_advances_cursor_to_each_gap_in_order(spark, pages, store, tmp_path):
    def make_elements(*days):
        return [element(day, time=NOON + day * DAY) for day in days]

    messages = [
        make_message("a", day, time=NOON + day * DAY) for day in (1, 2, 6, 7, 11, 12)
    ]
    history_path = write_parquet(tmp_path / "stored", messages, schemas.TICKER_MESSAGES)
    replies = [
        make_reply(n, "a", make_elements(*days))
        for n, days in enumerate([(13, 12), (9, 7), (4, 2)])
    ]
    feed_path = write_json(tmp_path / "calls.json", replies)
    for _ in range(2):
        call_log_df = mining.backfill_feed(spark, pages, feed_path, store, history_path)
        assert_rows_equal(
            call_log_df.select("call_no", "next_max_id"), [(1, 11), (2, 6), (3, 1)]
        )


def test_recovery_filters_by_user_and_skips_duplicates(
    spark, history, store, tmp_path, caplog
):
    user_messages = [
        element(2, author="ann", body="$A"),
        element(3, author="bo", body="$a"),
    ]
    input_paths = (
        write_parquet(tmp_path / "users", user_messages, schemas.USER_MESSAGES),
        write_parquet(tmp_path / "catalogue", [("cy", "user")], schemas.CATALOGUE),
    )
    for users, expected in [(["ANN", "Cy", "Dee"], [(2,)]), (None, [(3,)]), (None, [])]:
        assert_rows_equal(
            mining.recover_from_users(
                spark, *input_paths, store, history, users
            ).select("id"),
            expected,
        )
    assert caplog.messages == ["Unknown users: dee"]
    assert_rows_equal(read_stored_keys(spark, store), [("a", 2), ("a", 3)])
