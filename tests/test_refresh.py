"""Incremental refreshes match a full rebuild despite out-of-order loads, replays and failures."""

import math
from unittest.mock import patch

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    DAY,
    NOON,
    make_bar,
    element,
    make_message,
    make_reply,
    write_json,
    write_parquet,
)
from tickertone.jobs import mining, refresh
from tickertone.operators import panel, sentiment
from tickertone.sources import schemas
from tickertone.sources.message_store import MessageStore
from tickertone.sources.partitioned_table import PartitionedTable

MONDAY = NOON.date()


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def tables(tmp_path):
    return str(tmp_path / "tables")


def test_stale_or_duplicate_download_does_not_overwrite_newer_bar(
    spark, tables, tmp_path
):
    newer_bars = [
        make_bar("A", MONDAY, 2.0, 3.0, fetch_id=2, volume=None, high_price=math.inf)
    ]
    older_bars = [
        make_bar("a", MONDAY + offset * DAY, 1.0, 1.0) for offset in (0, 0, 1)
    ]
    for index, rows in enumerate([newer_bars, older_bars, older_bars]):
        downloads_path = write_parquet(
            tmp_path / f"download{index}", rows, schemas.PRICE_DOWNLOADS
        )
        result_df = refresh.load_bars(spark, downloads_path, tables)
    assert_rows_equal(
        result_df,
        [
            ("a", MONDAY, 2, 2.0, None, 2.0, 3.0, None, 2, False),
            ("a", MONDAY + DAY, 1, 1.0, 1.0, 1.0, 1.0, 100, 1, True),
        ],
    )


def test_download_archived_before_failure_is_applied_on_next_run(
    spark, tables, tmp_path
):
    first_path, second_path = (
        write_parquet(
            tmp_path / ticker,
            [make_bar(ticker, MONDAY, 1.0, 1.0)],
            schemas.PRICE_DOWNLOADS,
        )
        for ticker in "ab"
    )
    with patch.object(PartitionedTable, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh.load_bars(spark, first_path, tables)
    assert_rows_equal(
        refresh.load_bars(spark, second_path, tables).select("ticker"), [("a",), ("b",)]
    )


def test_sentiment_counts_each_message_exactly_once_after_failure(
    spark, store, tables, tmp_path
):
    history_path = write_parquet(
        tmp_path / "history", [make_message("a", 1)], schemas.TICKER_MESSAGES
    )
    elements = [element(1), element(2), element(3, "bearish", NOON - 90 * DAY)]
    feed_path = write_json(tmp_path / "feed.json", [make_reply(1, "A", elements)])
    MessageStore(spark, store).import_table(history_path)
    refresh.refresh_sentiment(spark, store, tables)
    # Simulate a failure between the two writes: the feed is in the store but not the daily table.
    mining.ingest_feed(spark, feed_path, store)
    for _ in range(2):
        assert_rows_equal(
            refresh.refresh_sentiment(spark, store, tables, feed=feed_path),
            [
                ("a", MONDAY, 2, 0, math.log(3), 1),
                ("a", MONDAY - 90 * DAY, 0, 1, -math.log(2), 1),
            ],
        )


def test_refresh_rejects_mismatched_source_store(spark, store, tables, tmp_path):
    history_path = write_parquet(
        tmp_path / "history", [make_message("a", 1)], schemas.TICKER_MESSAGES
    )
    MessageStore(spark, store).import_table(history_path)
    refresh.refresh_sentiment(spark, store, tables)
    with pytest.raises(ValueError, match="not built from"):
        refresh.refresh_sentiment(spark, str(tmp_path / "mistyped"), tables)


def test_price_history_upserts_only_changed_rows(spark, store, tables, tmp_path):
    days = range(20)
    messages = [
        make_message(ticker, n, time=NOON + n * DAY)
        for ticker in "ab"
        for n in days
        if n != 17
    ]
    history_path = write_parquet(
        tmp_path / "history", messages, schemas.TICKER_MESSAGES
    )
    initial_bars = [
        make_bar(ticker, MONDAY + n * DAY, 10.0, 10.0 + n)
        for ticker in "ab"
        for n in days
    ]
    downloads_path = write_parquet(
        tmp_path / "first", initial_bars, schemas.PRICE_DOWNLOADS
    )
    refresh.refresh_price_history(
        spark, store, tables, history_path, downloads=downloads_path
    )

    corrected_bars = [make_bar("a", MONDAY + 9 * DAY, 10.0, 99.0, fetch_id=2)]
    downloads_path = write_parquet(
        tmp_path / "corrected", corrected_bars, schemas.PRICE_DOWNLOADS
    )
    late_replies = [make_reply(1, "a", [element(17, "bearish", NOON + 17 * DAY)])]
    feed_path = write_json(tmp_path / "feed.json", late_replies)
    derived = refresh.DerivedTables(spark, tables)
    original_upsert = PartitionedTable.upsert
    upserted_dates = []

    def spy_on_upsert(table, updates_df, **options):
        if table == derived.price_history:
            upserted_dates.extend(row.bar_date for row in updates_df.collect())
        original_upsert(table, updates_df, **options)

    for expected_offsets in ([2, 17, 18, 19], []):
        upserted_dates.clear()
        with patch.object(PartitionedTable, "upsert", spy_on_upsert):
            result_df = refresh.refresh_price_history(
                spark, store, tables, history_path, feed_path, downloads_path
            )
        assert sorted(upserted_dates) == [MONDAY + n * DAY for n in expected_offsets]
    counts_df = sentiment.compute_daily_counts(
        MessageStore(spark, store, history_path).read()
    )
    for actual_df in (
        result_df,
        spark.read.parquet(f"{tables}/price_history").select(result_df.columns),
    ):
        assert_rows_equal(
            actual_df, panel.price_history(derived.bars.read(), counts_df)
        )
