"""Test that tables stay consistent across retries and interrupted writes."""

import shutil
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.files import list_visible_parquet_files
from tests.support.rows import make_df, make_message, make_messages_df, write_parquet
from tickertone.sources import folders, schemas
from tickertone.sources.message_store import MessageStore
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.sources.scratch import get_checkpoint_dir
from tickertone.sources.tables import Tables, read_messages
from tickertone.sources.ticker_layout import PartitionLayout

VALUES_SCHEMA = "ticker string, day int, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    layout = PartitionLayout("day", period_length=10, buckets=1)
    return PartitionedTable(
        spark, str(tmp_path / "table"), VALUES_SCHEMA, ["ticker", "day"], layout
    )


def read_as_plain_parquet(table):
    return table.spark.read.parquet(table.path).select("ticker", "day", "value")


def test_plain_parquet_read_reflects_upserts_and_deletes(spark, table):
    assert table.read().collect() == []
    table.upsert(
        make_df(
            spark, [("a", 1, 1), ("a", 2, 2), ("b", 1, 3), ("b", 50, 4)], VALUES_SCHEMA
        )
    )
    changes_df = make_df(
        spark,
        [("a", 1, None), ("b", 1, -1), ("b", 50, -1), ("x", 90, -1)],
        VALUES_SCHEMA,
    )
    table.upsert(changes_df, F.col("value") < 0)
    for value in (4, 5, 5):
        table.upsert(
            make_df(spark, [("c", 1, value)], VALUES_SCHEMA), position=[value, -1]
        )
        for actual_df in (table.read(), read_as_plain_parquet(table)):
            assert_rows_equal(actual_df, [("a", 1, None), ("a", 2, 2), ("c", 1, value)])
        assert table.position() == [value, -1]


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    table.upsert(make_df(spark, [("a", day, 0) for day in range(50)], VALUES_SCHEMA))
    files_before = set(list_visible_parquet_files(tmp_path))
    table.upsert(make_df(spark, [("a", 25, 1)], VALUES_SCHEMA))
    assert {
        file.parent.name
        for file in files_before ^ set(list_visible_parquet_files(tmp_path))
    } == {"period=2"}


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(
        make_df(spark, [("a", 1, 1), ("b", 1, 1)], VALUES_SCHEMA), position=[1]
    )
    failing_df = table.read().withColumn("value", F.raise_error("stopped").cast("long"))
    # If two stages fail at the same moment, Spark wraps both errors in a plain Java exception.
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.upsert(failing_df, position=[2])
    assert table.position() == [1]
    table.upsert(make_df(spark, [("a", 2, 2)], VALUES_SCHEMA))
    assert_rows_equal(
        read_as_plain_parquet(table), [("a", 1, 1), ("b", 1, 1), ("a", 2, 2)]
    )


@pytest.mark.parametrize("moves", range(8))
def test_upsert_is_atomic_when_interrupted_between_renames(spark, table, moves):
    def make_rows(value):
        return [("a", 0, value), ("a", 10, value)]

    unchanged_rows = [("b", 0, 0), ("b", 10, 0)]
    original_rename = folders.rename
    remaining_renames = [None] * moves
    table.upsert(
        make_df(spark, make_rows(1) + unchanged_rows, VALUES_SCHEMA), position=[1]
    )
    with patch.object(
        folders,
        "rename",
        lambda *paths: remaining_renames.pop() or original_rename(*paths),
    ):
        with pytest.raises(IndexError):
            table.upsert(make_df(spark, make_rows(2), VALUES_SCHEMA), position=[2])
    expected_version = 2 if moves else 1
    assert table.position() == [expected_version]
    assert_rows_equal(
        read_as_plain_parquet(table), make_rows(expected_version) + unchanged_rows
    )


def make_mined_messages_df(spark, rows):
    return make_messages_df(spark, rows).withColumn("reply_id", F.lit(1).cast("long"))


def test_store_skips_existing_messages(spark, tmp_path):
    history_rows = [make_message("a", 1, body="old")]
    history_path = write_parquet(
        tmp_path / "history", history_rows, schemas.TICKER_MESSAGES
    )
    store = MessageStore(spark, str(tmp_path / "store"), history_path)
    incoming_df = make_mined_messages_df(
        spark, [make_message("a", 1), make_message("a", 2), make_message("b", 1)]
    )
    assert store.insert_absent(incoming_df).count() == 2
    assert store.insert_absent(incoming_df).count() == 0
    assert_rows_equal(
        store.read().select("ticker", "id", "body"),
        [("a", 1, "old"), ("a", 2, "text"), ("b", 1, "text")],
    )


def test_rerun_recovers_from_interrupted_commit(spark, tmp_path):
    incoming_df = make_mined_messages_df(
        spark, [make_message(f"t{i}", i) for i in range(40)]
    )
    MessageStore(spark, str(tmp_path / "whole"), buckets=2).insert_absent(incoming_df)
    # Simulate a partial commit: one bucket is published, the other is still in the task output directory.
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "store"
    shutil.copytree(
        complete_dir / "_loads",
        partial_dir / "_loads",
        ignore=shutil.ignore_patterns("_in_table"),
    )
    shutil.copytree(complete_dir / "bucket=0of2", partial_dir / "bucket=0of2")
    shutil.copytree(
        complete_dir / "bucket=1of2",
        partial_dir / "_temporary/0/task_1_m_0/bucket=1of2",
    )

    store = MessageStore(spark, str(partial_dir))
    assert 0 < store.read().count() < 40
    store.insert_absent(incoming_df)
    for stored_df in (read_messages(spark, store.path), store.read_loads(1, 2)):
        assert_rows_equal(stored_df.select("id"), incoming_df.select("id"))


def test_rerun_completes_partially_published_load(spark, tmp_path):
    incoming_df = make_mined_messages_df(
        spark, [make_message(f"t{i}", i) for i in range(40)]
    )
    incoming_df.filter("id < 15").write.parquet(str(tmp_path / "some"))
    ignore_success_marker = shutil.ignore_patterns("_SUCCESS")
    shutil.copytree(
        tmp_path / "some",
        tmp_path / "store/_loads/load=1",
        ignore=ignore_success_marker,
    )

    store = MessageStore(spark, str(tmp_path / "store"))
    assert store.loads.last_settled_load() == 0
    store.insert_absent(incoming_df)
    assert store.loads.last_settled_load() == 2
    for stored_df in (read_messages(spark, store.path), store.read_loads(1, 2)):
        assert_rows_equal(stored_df.select("id"), incoming_df.select("id"))


def test_read_tickers_prunes_unrelated_buckets(spark, tmp_path):
    for num_buckets in (2, 8):
        rows = [make_message(f"{i:03d}", num_buckets) for i in range(40)]
        MessageStore(spark, str(tmp_path), buckets=num_buckets).insert_absent(
            make_mined_messages_df(spark, rows)
        )
    ticker_files_df = (
        spark.read.parquet(str(tmp_path))
        .filter("ticker = '007'")
        .select("_metadata.file_path")
    )
    required_files = {row[0] for row in ticker_files_df.collect()}
    for file in tmp_path.rglob("*.parquet"):
        if f"file:{file}" not in required_files:
            file.write_text("deliberately corrupted, so that reading it would fail")
    assert_rows_equal(
        MessageStore(spark, str(tmp_path)).read_tickers(["007"]).select("id"),
        [(2,), (8,)],
    )


def test_store_files_are_sorted_by_ticker_and_id(spark, awkward_data, tmp_path):
    MessageStore(spark, str(tmp_path), buckets=2).import_table(
        Tables(spark, awkward_data).path("ticker_messages")
    )
    arrow_tables = [
        pq.ParquetFile(file).read(["ticker", "id"])
        for file in list_visible_parquet_files(tmp_path)
    ]
    assert len(arrow_tables) == len(list(tmp_path.glob("bucket=*/period=*"))) > 2
    for arrow_table in arrow_tables:
        assert arrow_table == arrow_table.sort_by(
            [("ticker", "ascending"), ("id", "ascending")]
        )


def test_store_rejects_directory_with_other_data(spark, tmp_path):
    write_parquet(
        tmp_path / "part-0.parquet", [make_message("a", 1)], schemas.TICKER_MESSAGES
    )
    with pytest.raises(ValueError, match="other data"):
        MessageStore(spark, str(tmp_path)).insert_absent(
            make_mined_messages_df(spark, [make_message("a", 1)])
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
