"""Tests for the physical plan properties that determine whether queries scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.fixtures import settings
from tests.support.rows import make_df, make_message
from tickertone import joins
from tickertone.defaults import MINING_GAP_THRESHOLD
from tickertone.jobs import reports
from tickertone.operators import gaps
from tickertone.plans.catalog import get_named_queries
from tickertone.sources.tables import Tables

QUERIES = get_named_queries()


def get_executed_plan(df):
    """Run the query and return its final plan, after exchange reuse and join strategy selection."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "price_history",
        "gap_listing",
        "resume_points",
        "odd_gap_scan",
        "coverage_intervals",
        "store_quality_audit",
        "sentiment_rollup",
        "market_sentiment",
        "trending_tickers",
        "author_stance_changes",
    ],
)
def test_timestamps_are_parsed_once_and_body_column_is_pruned(
    spark, awkward_data, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_data))
    assert plan.count("RLIKE(created_at") == 1
    assert "body" not in plan
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_price_history_shuffles_daily_rows_by_ticker_once(spark, awkward_data):
    plan = get_executed_plan(QUERIES["price_history"](spark, awkward_data))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 3


def test_ticker_and_date_filters_are_pushed_down(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    paths = map(tables.path, ["ticker_messages", "price_bars", "store_collections"])
    plan = get_executed_plan(reports.price_history(spark, *paths, tickers=["ZQVU"]))
    assert "EqualTo(ticker,zqvu)" in plan
    assert "GreaterThanOrEqual(bar_date,2015-06-01)" in plan


@pytest.mark.parametrize("max_rows", [1, 2])
def test_ticker_list_is_broadcast_only_within_row_limit(
    spark, awkward_data, monkeypatch, max_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    messages_df = Tables(spark, awkward_data).messages
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = joins.make_ticker_filter(
            make_df(spark, [("zqvu",), ("none",)], "ticker string")
        )(messages_df)
        assert ("Broadcast" in get_executed_plan(filtered_df)) == (max_rows == 2)
    assert_rows_equal(filtered_df, messages_df.filter("ticker = 'zqvu'"))


def test_hot_ticker_in_single_partition_is_redistributed(spark, awkward_data):
    hot_ticker_df = (
        Tables(spark, awkward_data)
        .messages.filter("ticker = 'zqvu'")
        .repartition("ticker")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        blocks_df = gaps.summarise_blocks(
            gaps.timeline(hot_ticker_df), MINING_GAP_THRESHOLD
        )
        partition_counts = (
            blocks_df.groupBy(F.spark_partition_id()).sum("block_messages").collect()
        )
    assert (
        max(row_count for _, row_count in partition_counts) < hot_ticker_df.count() / 3
    )


@pytest.mark.parametrize("spacing", [1, 2**25])
def test_hot_ticker_block_size_and_count_are_bounded_for_any_id_spacing(spark, spacing):
    hot_ticker_df = spark.range(0, 40_000 * spacing, spacing).withColumns(
        {
            "ticker": F.lit("hot"),
            "created_at": F.lit(make_message("hot", 0)["created_at"]),
        }
    )
    blocks = gaps.summarise_blocks(
        gaps.timeline(hot_ticker_df), MINING_GAP_THRESHOLD
    ).collect()
    assert sum(block.block_messages for block in blocks) == 40_000
    assert max(block.block_messages for block in blocks) < 2_000
    assert len(blocks) < 400


def test_small_tickers_are_not_split_in_skewed_data(spark):
    ticker = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    messages_df = spark.range(90_000).withColumns(
        {"ticker": ticker, "created_at": F.lit(make_message("hot", 0)["created_at"])}
    )
    blocks = gaps.summarise_blocks(
        gaps.timeline(messages_df), MINING_GAP_THRESHOLD
    ).collect()
    assert max(block.block_messages for block in blocks) < 3_000
    assert len(blocks) < 1_400


@pytest.mark.parametrize("name", ["resume_points", "odd_gap_scan"])
def test_gap_scans_shuffle_messages_once_without_joins(spark, awkward_data, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward_data))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan


@pytest.mark.parametrize("name", ["resume_points", "odd_gap_scan"])
def test_id_block_lookup_avoids_codegen_fallback(spark, awkward_data, name):
    assert not re.search(
        "lambdafunction|from_json",
        get_executed_plan(QUERIES[name](spark, awkward_data)),
    )


def test_latest_messages_applies_group_limit_before_shuffle(spark, awkward_data):
    plan = get_executed_plan(QUERIES["latest_messages"](spark, awkward_data))
    assert re.search("WindowGroupLimit .*Partial", plan.split("Exchange")[-1])
