"""Test that streaming results match batch results despite late data, restarts and replayed batches."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    DAY,
    HOUR,
    NOON,
    SECOND,
    make_bar,
    element,
    make_message,
    make_messages_df,
    make_page_snapshot,
    make_reply,
    write_json,
    write_parquet,
)
from tickertone.jobs.mining import compact_store, quarantine_table
from tickertone.operators.ordering import ID_BLOCK_BITS
from tickertone.operators.sentiment import (
    trading_day_window,
    compute_daily_counts,
    build_smoothed_indexes,
)
from tickertone.sources import schemas
from tickertone.sources.message_store import MessageStore
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.streaming import attention, mining, sentiment

MONDAY = NOON.date()
MINUTE = timedelta(minutes=1)


class LandingFolder:
    """A streaming source directory that receives each batch of rows as a new file."""

    def __init__(self, folder, schema=None):
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)
        self.schema = schema
        self.numbers = count()

    def land(self, *rows):
        file = self.folder / f"delivery{next(self.numbers)}"
        if self.schema:
            write_parquet(file, rows, self.schema)
        else:
            write_json(file, rows)


@pytest.fixture
def messages(spark, tmp_path):
    return LandingFolder(tmp_path / "messages", schemas.TICKER_MESSAGES)


@pytest.fixture
def feed(tmp_path):
    return LandingFolder(tmp_path / "feed")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@contextmanager
def dying_after(owner, method):
    """Fail the stream after the given method completes but before the micro-batch is committed."""
    original_method = getattr(owner, method)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException
    ) as exc_info:
        patch.setattr(owner, method, call_then_fail)
        yield
    assert "stopped" in str(exc_info.value)


def test_ingest_deduplicates_messages(spark, feed, output):
    replayed_reply = make_reply(1, "A", [element(9), element(8, None)])
    feed.land(replayed_reply, make_reply(2, "a", "<html>"))
    with dying_after(MessageStore, "insert_absent"):
        mining.ingest(spark, feed.path, output)
    feed.land(
        replayed_reply,
        make_reply(3, "a", [element(9, "bearish"), element(1, time=NOON - 400 * DAY)]),
    )
    stored_df = mining.ingest(spark, feed.path, output)
    assert_rows_equal(
        stored_df.select("id", "sentiment_class"), [(9, "bullish"), (1, "bullish")]
    )
    assert_rows_equal(quarantine_table(spark, output).read().select("reply_id"), [(2,)])


def test_feed_health_deduplicates_replies_across_restarts(spark, feed, output):
    replayed_reply = make_reply(
        1, "A", [element(5), element(5), element(3, None), None]
    )
    feed.land(replayed_reply, make_reply(2, "a", []))
    with dying_after(PartitionedTable, "upsert"):
        mining.feed_health(spark, feed.path, output)
    feed.land(replayed_reply, make_reply(3, "a", None, fetched_at=NOON - SECOND))
    assert_rows_equal(
        mining.feed_health(spark, feed.path, output),
        [("a", NOON, 2, 0, 1, 3, 2, 3), ("a", NOON - HOUR, 1, 1, 0, 0, 0, None)],
    )


def test_daily_sentiment_accepts_messages_that_are_months_late(spark, messages, output):
    messages.land(make_message("a", 3))
    with dying_after(PartitionedTable, "upsert"):
        sentiment.daily_sentiment(spark, messages.path, output)
    messages.land(make_message("a", 1, "bearish", NOON - 200 * DAY))
    messages.land(make_message("a", 2))
    assert_rows_equal(
        sentiment.daily_sentiment(spark, messages.path, output, files_per_batch=1),
        [
            ("a", MONDAY, 2, 0, math.log(3)),
            ("a", MONDAY - 200 * DAY, 0, 1, -math.log(2)),
        ],
    )


def test_downstream_stream_consumes_ingested_messages(spark, feed, output, tmp_path):
    store_path = str(tmp_path / "store")
    for i in (1, 2):
        feed.land(
            make_reply(i, "a", [element(1), element(i)]), make_reply(-i, "a", None)
        )
        mining.ingest(spark, feed.path, store_path)
        counts_df = sentiment.daily_sentiment(spark, store_path, output).drop(
            "sentiment"
        )
        assert_rows_equal(counts_df, [("a", MONDAY, i, 0)])


def test_store_compaction_does_not_affect_consumers(spark, feed, output, tmp_path):
    store_path = str(tmp_path / "store")
    feed.land(make_reply(1, "a", [element(1)]))
    mining.ingest(spark, feed.path, store_path)
    sentiment.daily_sentiment(spark, store_path, output)
    feed.land(make_reply(2, "a", [element(2)]))
    mining.ingest(spark, feed.path, store_path, compact_every=2)
    assert len(spark.read.parquet(store_path).inputFiles()) == 1
    feed.land(make_reply(3, "a", [element(3), element(1)]))
    mining.ingest(spark, feed.path, store_path)
    compact_store(spark, store_path)
    for consumer_output in (output, str(tmp_path / "newcomer")):
        assert_rows_equal(
            sentiment.daily_sentiment(spark, store_path, consumer_output).select(
                "bullish"
            ),
            [(3,)],
        )
    with pytest.raises(ValueError, match="cannot be archived"):
        sentiment.daily_sentiment(
            spark, store_path, output, archive=str(tmp_path / "archive")
        )


def test_archiving_moves_source_files_without_data_loss(spark, feed, output, tmp_path):
    def run_ingest():
        archive_path = str(tmp_path / "archive")
        return mining.ingest(
            spark, feed.path, output, files_per_batch=1, archive=archive_path
        )

    def list_file_numbers(directory):
        return sorted(int(file.name[-1]) for file in directory.rglob("delivery?"))

    for i in range(2):
        feed.land(make_reply(i, "a", [element(i)]))
    run_ingest()
    feed.land(make_reply(2, "a", [element(2)]))
    with dying_after(MessageStore, "recover"):
        run_ingest()
    assert list_file_numbers(feed.folder) == [2]
    feed.land(make_reply(3, "a", [element(3)]))
    assert_rows_equal(run_ingest().select("id"), [(0,), (1,), (2,), (3,)])
    assert (
        list_file_numbers(tmp_path / "archive"),
        list_file_numbers(feed.folder),
    ) == ([0, 1, 2], [3])


def test_watermark_evicts_old_state_and_drops_late_messages(
    spark, messages, output, caplog
):
    def run_and_read_counts():
        sentiment.daily_sentiment(spark, messages.path, output, max_delay_days=2)
        return spark.read.parquet(f"{output}/daily_sentiment").select(
            "trading_day", "bullish"
        )

    # The session time zone has a DST transition on the sixth of these days.
    timestamps = [
        NOON + day * DAY + offset
        for day in range(10)
        for offset in (0 * DAY, DAY - SECOND)
    ]
    messages.land(*(make_message("a", i, time=ts) for i, ts in enumerate(timestamps)))
    assert_rows_equal(
        run_and_read_counts(), [(MONDAY + day * DAY, 2) for day in range(10)]
    )
    assert spark.read.format("statestore").load(f"{output}/_checkpoint").count() == 3
    assert not caplog.messages

    messages.land(
        make_message("a", 98, time=NOON + 6 * DAY),
        make_message("a", 99, time=NOON + 7 * DAY),
    )
    assert_rows_equal(
        run_and_read_counts(),
        [(MONDAY + day * DAY, 2 + (day == 7)) for day in range(10)],
    )
    assert "later than allowed" in caplog.text


def test_rolling_sentiment_includes_days_evicted_from_state(spark, messages, output):
    rows = [make_message("a", day, time=NOON + day * DAY) for day in range(9)]
    for batch in (rows[:7], rows[7:]):
        messages.land(*batch)
        smoothed_df = sentiment.rolling_sentiment(
            spark, messages.path, output, max_delay_days=0
        )
    counts_df = compute_daily_counts(make_messages_df(spark, rows))
    assert_rows_equal(
        smoothed_df,
        counts_df.withColumns(build_smoothed_indexes(trading_day_window()))[
            smoothed_df.columns
        ],
    )


def test_polling_stream_processes_new_files_until_stopped(spark, messages, output):
    messages.land(make_message("a", 1))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            sentiment.daily_sentiment, spark, messages.path, output, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            # Write outside the source directory, then hard-link, so the stream never reads a partial file.
            staged_file = messages.folder.parent / "late"
            write_parquet(staged_file, [make_message("a", 2)], schemas.TICKER_MESSAGES)
            (messages.folder / "late").hardlink_to(staged_file)
            # The first wait may return on a trigger that listed the directory before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result(), [("a", MONDAY, 2, 0, math.log(3))])


def test_backfilled_day_updates_subsequent_rolling_values(spark, messages, output):
    rows = [
        make_message("a", n, "bearish" if n == 4 else "bullish", NOON + n * DAY)
        for n in range(15)
    ]
    messages.land(*rows[:4], *rows[5:])
    sentiment.rolling_sentiment(spark, messages.path, output)
    messages.land(rows[4])
    with dying_after(PartitionedTable, "upsert"):
        sentiment.rolling_sentiment(spark, messages.path, output)
    counts_df = compute_daily_counts(make_messages_df(spark, rows))
    expected_df = counts_df.withColumns(
        build_smoothed_indexes(trading_day_window())
    ).drop("bullish", "bearish")
    assert_rows_equal(
        sentiment.rolling_sentiment(spark, messages.path, output), expected_df
    )


def test_backfill_closes_gaps(spark, messages, output):
    def make_message_on_day(day):
        return make_message("a", day * 2 ** (ID_BLOCK_BITS - 3), time=NOON + day * DAY)

    messages.land(
        make_message_on_day(9),
        make_message_on_day(5),
        make_message_on_day(1),
        make_message("single", 1),
    )
    assert_rows_equal(
        mining.resume_points(spark, messages.path, output),
        [("a", 3, 2, make_message_on_day(9)["id"]), ("single", 1, 0, None)],
    )
    messages.land(make_message_on_day(7))
    with dying_after(PartitionedTable, "upsert"):
        mining.resume_points(spark, messages.path, output)
    assert_rows_equal(
        mining.resume_points(spark, messages.path, output),
        [("a", 4, 1, make_message_on_day(5)["id"]), ("single", 1, 0, None)],
    )


def test_block_summaries_are_stored_only_for_dense_id_ranges(
    spark, messages, output, monkeypatch
):
    monkeypatch.setattr(mining, "CROWDED_RANGE", 10, raising=False)

    def make_messages_on_days(ticker, days):
        return [
            make_message(ticker, day * 2**24, time=NOON + day * DAY) for day in days
        ]

    expected_sparse_row = ("thin", 3, 1, 9 * 2**24)
    messages.land(
        *make_messages_on_days("busy", range(10, 16)),
        *make_messages_on_days("thin", [1, 2, 9]),
    )
    assert_rows_equal(
        mining.resume_points(spark, messages.path, output),
        [("busy", 6, 0, 10 * 2**24), expected_sparse_row],
    )
    messages.land(*make_messages_on_days("busy", [*range(20, 26), 40]))
    with dying_after(PartitionedTable, "upsert"):
        mining.resume_points(spark, messages.path, output)
    messages.land(*make_messages_on_days("busy", [17, 18, 39]))
    assert_rows_equal(
        mining.resume_points(spark, messages.path, output),
        [("busy", 16, 1, 39 * 2**24), expected_sparse_row],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/blocks").groupBy("ticker").count(), [("busy", 16)]
    )


def test_prices_and_messages_join_regardless_of_arrival_order(
    spark, messages, output, tmp_path
):
    downloads = LandingFolder(tmp_path / "downloads", schemas.PRICE_DOWNLOADS)
    downloads.land(make_bar("A", MONDAY, 2.0, 3.0, fetch_id=2, volume=None))
    messages.land(make_message("a", 1, time=NOON - DAY))
    sentiment.price_sentiment(spark, messages.path, downloads.path, output)
    downloads.land(
        make_bar("a", MONDAY, 1.0, 1.0), make_bar("a", MONDAY + DAY, 1.0, math.nan)
    )
    messages.land(make_message("a", 2, "bearish"))
    assert_rows_equal(
        sentiment.price_sentiment(spark, messages.path, downloads.path, output),
        [
            ("a", MONDAY - DAY, None, None, None, 1, 0, math.log(2)),
            ("a", MONDAY, 2.0, 3.0, None, 0, 1, -math.log(2)),
            ("a", MONDAY + DAY, 1.0, None, 100, None, None, None),
        ],
    )


def test_top_watched_removes_ticker_only_on_newer_valid_count(spark, output, tmp_path):
    pages = LandingFolder(tmp_path / "pages", schemas.SYMBOL_PAGES)
    pages.land(
        make_page_snapshot(1, "falls", "20,001"),
        make_page_snapshot(2, "broken", 30_000),
        make_page_snapshot(3, "stays", 40_000),
    )
    assert attention.top_watched(spark, pages.path, output).count() == 3
    pages.land(
        make_page_snapshot(4, "FALLS", "20,000"),
        make_page_snapshot(5, "broken", "n/a"),
        make_page_snapshot(6, "stays", 1, fetched_at=NOON - DAY),
    )
    assert_rows_equal(
        attention.top_watched(spark, pages.path, output),
        [("broken", 30_000, NOON), ("stays", 40_000, NOON)],
    )


def test_late_message_merges_two_sessions(spark, messages, output):
    def make_messages_at_minutes(*minutes):
        return [
            make_message("a", minute, time=NOON + minute * MINUTE) for minute in minutes
        ]

    message_after_gap = make_message("a", 999, time=NOON + 102 * MINUTE + SECOND)
    messages.land(*make_messages_at_minutes(0, 1, 10, 70, 71, 72), message_after_gap)
    assert attention.activity_sessions(spark, messages.path, output).count() == 2
    messages.land(make_message("a", 40, None, NOON + 40 * MINUTE))
    with dying_after(PartitionedTable, "upsert"):
        attention.activity_sessions(spark, messages.path, output)
    assert_rows_equal(
        attention.activity_sessions(spark, messages.path, output),
        [("a", NOON, NOON + 72 * MINUTE, 7, 6, 0)],
    )
