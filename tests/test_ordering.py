"""Block-partitioned operators match standard window functions regardless of block size."""

import random
from bisect import bisect_left
from itertools import groupby, zip_longest
from operator import itemgetter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.fixtures import settings
from tests.support.rows import make_df
from tickertone.operators.ordering import (
    BlockedOrder,
    get_id_block,
    with_bucket_index,
    with_rank,
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot"] * 5 + ["a", "b"]),
            row_id,
            rng.choice([None, None, 1, 2, 30]),
        )
        for row_id in rng.sample(range(-200, 200), 250)
    ]
    return make_df(
        spark, [*records, ("single", 0, None)], "ticker string, id bigint, value bigint"
    )


@pytest.fixture(params=[0, 3, 40], ids=["row per block", "small blocks", "huge blocks"])
def order(request, spark):
    return BlockedOrder(
        ["ticker"], F.col("id"), get_id_block(F.col("id"), request.param)
    )


def by_id():
    return Window.partitionBy("ticker").orderBy("id")


def test_with_previous_matches_lag(rows, order):
    expected_df = rows.select(
        "*", F.lag("id").over(by_id()), F.lag("value").over(by_id())
    )
    assert_rows_equal(order.with_previous(rows, "id", "value"), expected_df)


def test_with_next_matches_lead(rows, order):
    assert_rows_equal(
        order.with_next(rows, "value"), rows.select("*", F.lead("value").over(by_id()))
    )


def test_runs_group_consecutive_equal_values(rows, order):
    flagged_df = rows.withColumn("value", F.col("value").isNull())
    sorted_rows = sorted(flagged_df.collect())
    runs = [list(run) for _, run in groupby(sorted_rows, itemgetter("ticker", "value"))]
    expected = [
        (
            *run[0],
            len(run),
            next_run[0][1:] if next_run and next_run[0][0] == run[0][0] else None,
        )
        for run, next_run in zip_longest(runs, runs[1:])
    ]
    assert_rows_equal(order.runs(flagged_df, "value"), expected)


def test_running_totals_and_forward_filled_values(rows, order):
    preceding_window = by_id().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(by_id())),
        F.last("value", ignorenulls=True).over(preceding_window),
    )
    value = F.col("value")
    assert_rows_equal(
        order.with_running(rows, {"total": value}, {"carried": value}), expected_df
    )


@pytest.mark.parametrize("keys", [[], ["ticker"]])
def test_ranks_are_contiguous_across_partitions(spark, rows, keys):
    sort_cols = [F.desc_nulls_last("value"), F.col("id"), F.col("ticker")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_rank(rows, sort_cols, keys)
    assert len(ranked_df.inputFiles()) > 1
    reference_window = Window.partitionBy(*keys).orderBy(sort_cols)
    assert_rows_equal(
        ranked_df, rows.select("*", F.row_number().over(reference_window))
    )


@pytest.mark.parametrize("count", [0, 1, 7, 8, 70_000])
def test_bucket_index_matches_bisect_left(spark, count):
    boundaries = list(range(2**62, 2**62 + 2 * count, 2))
    values = range(2**62 - 1, 2**62 + 17)
    bucketed_df = with_bucket_index(
        spark.range(values.start, values.stop), "n", F.col("id"), boundaries
    )
    assert_rows_equal(
        bucketed_df, [(value, bisect_left(boundaries, value)) for value in values]
    )
