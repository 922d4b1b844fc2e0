"""Small batches read only a fraction of the stored data and still match a full rebuild."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.files import unreadable_except
from tests.support.fixtures import settings
from tests.support.rows import (
    DAY,
    NOON,
    make_bar,
    make_daily_bars,
    date_at_offset,
    element,
    make_df,
    make_message,
    make_messages_df,
    make_reply,
    make_daily_messages,
    write_parquet,
)
from tickertone.defaults import MINING_GAP_THRESHOLD
from tickertone.jobs import exports, mining
from tickertone.jobs.refresh import DerivedTables
from tickertone.operators import gaps, panel
from tickertone.operators.sentiment import (
    trading_day_window,
    compute_daily_counts,
    build_smoothed_indexes,
)
from tickertone.sources import message_store, schemas
from tickertone.sources.message_store import IDS_PER_PERIOD, MessageStore
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.sources.tables import read_messages
from tickertone.sources.ticker_layout import PartitionLayout
from tickertone.streaming import attention, sentiment
from tickertone.streaming import mining as mining_streams

TICKERS = "abcdefgh"
# This day offset falls in the middle of a partition period in the daily tables.
MIDDLE_DAY = 157


def is_near_middle(row):
    return row["ticker"] == "a" and date_at_offset(MIDDLE_DAY) in row.values()


def make_multi_year_messages():
    tags_by_day = {offset: "+-"[offset % 3 == 0] for offset in range(-400, 700)}
    return [
        row for ticker in TICKERS for row in make_daily_messages(ticker, tags_by_day)
    ]


@pytest.mark.parametrize("job", [mining.ingest_feed, mining.ingest_until_duplicate])
def test_insert_prunes_by_bucket_and_id_range(spark, tmp_path, job):
    messages = [
        make_message(ticker, period * IDS_PER_PERIOD)
        for ticker in TICKERS
        for period in range(4)
    ]
    store = MessageStore(spark, str(tmp_path / "store"))
    store.import_table(
        write_parquet(tmp_path / "history", messages, schemas.TICKER_MESSAGES)
    )
    existing_ids = {"a": 0, "b": 3 * IDS_PER_PERIOD}
    replies = [
        make_reply(
            n,
            ticker,
            [element(existing_ids[ticker] + 1), element(existing_ids[ticker])],
        )
        for n, ticker in enumerate(existing_ids)
    ]
    feed_path = write_parquet(tmp_path / "feed", replies, schemas.FEED_REPLIES)
    with unreadable_except(
        tmp_path / "store", lambda row: existing_ids.get(row["ticker"]) == row["id"]
    ) as unreadable_fraction:
        job(spark, feed_path, store.path, feed_format="parquet")
    assert unreadable_fraction > 0.8
    inserted_df = store.read().filter("reply_id IS NOT NULL").select("ticker", "id")
    assert_rows_equal(
        inserted_df, [(ticker, existing_ids[ticker] + 1) for ticker in existing_ids]
    )


@pytest.fixture
def wide_store(spark, tmp_path):
    """Return a 2,000-ticker store and a ticker-to-ID map of 200 tickers in 2 of its 16 buckets."""
    store = MessageStore(spark, str(tmp_path / "store"))
    store.insert_absent(
        make_messages_df(spark, [make_message(f"t{n}", 2 * n) for n in range(2000)])
    )
    two_buckets_df = spark.read.parquet(store.path).filter(
        "bucket IN ('3of16', '11of16')"
    )
    return store, {row.ticker: row.id for row in two_buckets_df.take(200)}


@pytest.mark.parametrize("new_ids", [1, 9], ids=["few ids", "many ids"])
def test_batch_of_200_tickers_reads_only_matching_buckets(
    spark, tmp_path, wide_store, new_ids
):
    store, existing_ids = wide_store
    batch = [
        make_message(ticker, existing_ids[ticker] + n)
        for ticker in existing_ids
        for n in range(new_ids + 1)
    ]
    with unreadable_except(
        tmp_path / "store", lambda row: row["ticker"] in existing_ids
    ) as unreadable_fraction:
        inserted_df = store.insert_absent(make_messages_df(spark, batch))
    assert unreadable_fraction > 0.8
    assert (inserted_df.count(), store.read().count()) == (
        200 * new_ids,
        2000 + 200 * new_ids,
    )


@pytest.mark.parametrize("pushed_names", [10, 1000], ids=["long list", "short list"])
def test_export_prunes_buckets_by_ticker_list(
    spark, tmp_path, wide_store, monkeypatch, pushed_names
):
    monkeypatch.setattr(message_store, "MAX_PUSHED_VALUES", pushed_names)
    store, existing_ids = wide_store
    tickers = list(existing_ids)[::9]
    list_path = tmp_path / "list.txt"
    list_path.write_text("\r\n".join(tickers).upper())
    with unreadable_except(
        tmp_path / "store", lambda row: row["ticker"] in tickers
    ) as unreadable_fraction:
        exported_df = exports.export_sentiment(
            spark, store.path, str(list_path), str(tmp_path / "out")
        )
    assert unreadable_fraction > 0.8
    assert_rows_equal(
        exported_df.select("ticker", "trading_day"),
        [(ticker, date_at_offset(0)) for ticker in tickers],
    )


def test_bloom_filters_skip_row_groups_without_matching_ids(spark, wide_store):
    store, existing_ids = wide_store

    def count_scanned_rows(keys):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            candidates_df = store.read_near(
                make_df(spark, keys, "ticker string, id bigint")
            )
            candidates_df.collect()
        scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(existing_ids.items()) >= 200
    assert (
        count_scanned_rows(
            (ticker, message_id + 1) for ticker, message_id in existing_ids.items()
        )
        == 0
    )


def test_large_batch_skips_stored_rows_between_its_id_ranges(
    spark, tmp_path, monkeypatch
):
    store = MessageStore(spark, str(tmp_path))
    step = IDS_PER_PERIOD // 1000
    messages = [make_message(ticker, n * step) for ticker in "ab" for n in range(2000)]
    store.insert_absent(make_messages_df(spark, messages))
    offsets = [*range(-600, 2), *range(1997, 2600)]
    batch_df = make_messages_df(spark, [make_message("a", n * step) for n in offsets])
    existing_keys = [("a", n * step) for n in (0, 1, 1997, 1998, 1999)]
    assert_rows_equal(store.read_near(batch_df).select("ticker", "id"), existing_keys)

    monkeypatch.setattr(message_store, "SPAN_SLOTS", 2)
    inserted_df = store.insert_absent(batch_df).select("id")
    assert_rows_equal(inserted_df, [(n * step,) for n in offsets if not 0 <= n < 2000])


def test_import_reruns_only_when_source_table_changes(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path / "store"))
    for size in (1, 2):
        rows = make_daily_messages("a", {0: "+" * size})
        history_path = write_parquet(
            tmp_path / "history", rows, schemas.TICKER_MESSAGES
        )
        store.import_table(history_path)
        store.import_table(history_path)
        assert (store.loads.last_settled_load(), store.read().count()) == (size, size)


def test_read_around_finds_neighbours_in_distant_partitions(spark, tmp_path):
    schema = "ticker string, step bigint"
    table = PartitionedTable(
        spark, str(tmp_path), schema, ["ticker", "step"], PartitionLayout("step", 40)
    )
    sparse_rows = [("it's sparse", step) for step in (-900, 3, 100, 99_999)]
    table.upsert(
        make_df(
            spark,
            sparse_rows + [(ticker, n) for ticker in "ab" for n in range(200)],
            schema,
        )
    )
    ranges_df = make_df(
        spark,
        [("a", 50, 51), ("it's sparse", 100, 100)],
        "ticker string, low long, high long",
    )
    assert_rows_equal(
        table.read_around(ranges_df, before=2, after=1),
        [("a", n, (n > 51) - (n < 50)) for n in range(40, 62)]
        + [(*row, side) for row, side in zip(sparse_rows, (-1, -1, 0, 1))],
    )


def test_single_day_refresh_prunes_unaffected_partitions(spark, tmp_path):
    history_path = write_parquet(
        tmp_path / "history", make_multi_year_messages(), schemas.TICKER_MESSAGES
    )
    store = MessageStore(spark, str(tmp_path / "store"), history_path)
    derived = DerivedTables(spark, str(tmp_path / "tables"))
    bars = [
        row
        for ticker in TICKERS
        for row in make_daily_bars(ticker, [10 + n % 9 for n in range(1100)], -400)
    ]
    derived.bring_up_to_date(store, make_df(spark, bars, schemas.PRICE_DOWNLOADS))

    late_reply = make_reply(
        1, "a", [element(10**6, "bearish", NOON + MIDDLE_DAY * DAY)]
    )
    mining.store_replies(store, make_df(spark, [late_reply], schemas.FEED_REPLIES))
    corrected_df = make_df(
        spark,
        [make_bar("a", date_at_offset(MIDDLE_DAY), 5, 50, fetch_id=2)],
        schemas.PRICE_DOWNLOADS,
    )
    with unreadable_except(tmp_path / "tables", is_near_middle) as unreadable_fraction:
        derived.bring_up_to_date(store, corrected_df)
    assert unreadable_fraction > 0.85
    rebuilt_df = panel.price_history(
        derived.bars.read(), compute_daily_counts(store.read())
    )
    assert_rows_equal(derived.price_history.read(), rebuilt_df)


def run_with_late_message(
    spark, tmp_path, run_stream, initial_messages, late_message, is_required, **options
):
    """Run a stream, then process a late message with only the required state files readable."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_parquet(input_dir / "earlier", initial_messages, schemas.TICKER_MESSAGES)
    run_stream(spark, str(input_dir), str(output_dir), **options)
    write_parquet(input_dir / "late", [late_message], schemas.TICKER_MESSAGES)
    with unreadable_except(output_dir, is_required) as unreadable_fraction:
        run_stream(spark, str(input_dir), str(output_dir), **options)
    assert unreadable_fraction > 0.85
    return run_stream(spark, str(input_dir), str(output_dir), **options)


def test_rolling_sentiment_reads_only_days_around_change(spark, tmp_path):
    initial_messages = make_multi_year_messages()
    late_message = make_message("a", 10**6, "bearish", NOON + MIDDLE_DAY * DAY)
    result_df = run_with_late_message(
        spark,
        tmp_path,
        sentiment.rolling_sentiment,
        initial_messages,
        late_message,
        is_near_middle,
    )
    counts_df = compute_daily_counts(
        make_messages_df(spark, [*initial_messages, late_message])
    )
    assert_rows_equal(
        result_df,
        counts_df.withColumns(build_smoothed_indexes(trading_day_window())).select(
            result_df.columns
        ),
    )


def test_sessionization_reads_only_adjacent_sessions(spark, tmp_path):
    event_time = NOON + 93 * DAY

    def is_required(row):
        return (row["ticker"], row["first_time"]) == ("a", event_time)

    late_message = make_message("a", 10**6, time=event_time)
    result_df = run_with_late_message(
        spark,
        tmp_path,
        attention.activity_sessions,
        make_multi_year_messages(),
        late_message,
        is_required,
        min_messages=2,
    )
    assert_rows_equal(result_df, [("a", event_time, event_time, 2, 1, 1)])


def test_resume_points_read_one_summary_per_distant_id_range(spark, tmp_path):
    def make_message_on_day(ticker, day):
        return make_message(ticker, day * 2**25, time=NOON + day * DAY)

    def is_required(row):
        is_range_summary = row.get("block_messages", 0) > 1
        return row["ticker"] == "a" and (
            is_range_summary or "holes" in row or row["block"] == 299 * 8
        )

    initial_messages = [
        make_message_on_day(ticker, n)
        for ticker in TICKERS
        for n in range(512)
        if n not in (63, 64, 300, 301)
    ]
    run_stream = mining_streams.resume_points
    result_df = run_with_late_message(
        spark,
        tmp_path,
        run_stream,
        initial_messages,
        make_message_on_day("a", 300),
        is_required,
    )
    assert_rows_equal(
        result_df.filter(F.col("ticker") < "c"),
        [("a", 509, 1, 65 * 2**25), ("b", 508, 2, 302 * 2**25)],
    )
    timeline_df = gaps.timeline(read_messages(spark, str(tmp_path / "inbox")))
    columns = ["ticker", "resume_id"]
    assert_rows_equal(
        result_df.select(columns),
        gaps.resume_points(timeline_df, MINING_GAP_THRESHOLD).select(columns),
    )
