"""Tests that compaction preserves rows and makes the file count independent of the load count."""

import logging
from unittest.mock import patch

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.files import list_visible_parquet_files, unreadable_except
from tests.support.fixtures import settings
from tests.support.rows import make_message, make_messages_df
from tickertone.jobs.mining import compact_store
from tickertone.sources import folders, partitioned_table
from tickertone.sources.message_store import IDS_PER_PERIOD, MessageStore
from tickertone.sources.partitioned_table import PartitionedTable

ROWS = [
    make_message(ticker, i * IDS_PER_PERIOD // 100, body=[None, "", " é\n"][i % 3])
    for i in range(200)
    for ticker in ("a", "007")
]


def make_fragmented_store(spark, store_dir, files_per_ticker):
    """Build a store of small files, simulating ``files_per_ticker`` loads of both tickers."""
    store = MessageStore(spark, str(store_dir))
    with settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(200 // files_per_ticker)}
    ):
        store.insert_absent(make_messages_df(spark, ROWS))
    return store


@pytest.mark.parametrize("loads", [10, 200])
def test_compacted_lookup_lists_one_file_per_period_regardless_of_load_count(
    spark, tmp_path, caplog, loads
):
    store = make_fragmented_store(spark, tmp_path, loads)
    assert len(store.read_tickers(["A"]).inputFiles()) == loads
    with caplog.at_level(logging.INFO, "tickertone"):
        compact_store(spark, store.path)
    assert f"from {2 * loads} files to 4" in caplog.text
    assert len(store.read_tickers(["A"]).inputFiles()) == 2
    assert_rows_equal(store.read().drop("reply_id"), make_messages_df(spark, ROWS))


def test_compaction_after_insert_rewrites_only_fragmented_partitions(spark, tmp_path):
    store = make_fragmented_store(spark, tmp_path, 10)
    assert store.table.compact() == (20, 4)
    compacted_files = set(list_visible_parquet_files(tmp_path))
    assert store.table.compact() == (4, 4)
    assert set(list_visible_parquet_files(tmp_path)) == compacted_files

    assert (
        store.insert_absent(
            make_messages_df(spark, [ROWS[0], make_message("a", 1)])
        ).count()
        == 1
    )
    with unreadable_except(
        tmp_path, lambda row: row["ticker"] == "a" and row["id"] < 2
    ):
        assert store.table.compact() == (5, 4)
    assert len(compacted_files - set(list_visible_parquet_files(tmp_path))) == 1
    assert store.read().count() == len(ROWS) + 1


def test_compaction_skips_files_above_size_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned_table, "SMALL_FILE_BYTES", 100)
    assert make_fragmented_store(spark, tmp_path, 10).table.compact() == (20, 20)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("id > 0"),
        lambda df: df.union(df.filter("id = 0")),
        lambda df: df.fillna("", ["body"]),
        lambda df: df.withColumns(
            {"ingest_seq": df.reply_id, "reply_id": df.ingest_seq}
        ),
        lambda df: df.withColumn("sentiment", df.sentiment.withField("class", df.body)),
    ],
    ids=["lost", "doubled", "altered", "moved", "retagged"],
)
def test_original_files_are_preserved_when_validation_fails(spark, tmp_path, spoil):
    store = make_fragmented_store(spark, tmp_path, 10)
    original_draft = PartitionedTable._draft
    original_files = list_visible_parquet_files(tmp_path)
    with patch.object(
        PartitionedTable, "_draft", lambda table, df: original_draft(table, spoil(df))
    ):
        with pytest.raises(RuntimeError, match="does not hold the rows"):
            compact_store(spark, store.path)
    assert list_visible_parquet_files(tmp_path) == original_files


def test_insert_after_interrupted_compaction_creates_no_duplicates(spark, tmp_path):
    store = make_fragmented_store(spark, tmp_path, 10)
    original_rename = folders.rename
    allowed_calls = [None] * 4
    with patch.object(
        folders, "rename", lambda *args: allowed_calls.pop() or original_rename(*args)
    ):
        with pytest.raises(IndexError):
            compact_store(spark, store.path)
    assert store.insert_absent(make_messages_df(spark, ROWS)).isEmpty()
    assert_rows_equal(store.read().drop("reply_id"), make_messages_df(spark, ROWS))


def test_sql_on_registered_table_prunes_partitions(spark, tmp_path):
    store = make_fragmented_store(spark, tmp_path / "it's a store", 10)
    for _ in range(2):
        compact_store(spark, store.path, table_name="compacted_messages")
    assert spark.sql("SHOW PARTITIONS compacted_messages").count() == 4
    period_df = spark.sql("SELECT * FROM compacted_messages WHERE period = 1")
    assert (period_df.count(), len(period_df.inputFiles())) == (200, 2)


def test_compacting_empty_store_returns_no_rows(spark, tmp_path):
    assert compact_store(spark, str(tmp_path)).collect() == []
