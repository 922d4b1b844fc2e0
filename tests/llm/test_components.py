"""Tests for connected components and tiling, shared by the three near-duplicate searches."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.fixtures import settings
from tests.support.rows import make_df
from tickertone.llm.components import EDGES_SCHEMA, find_component_roots
from tickertone.llm.tiles import map_tiles, iter_candidate_pairs, assign_tiles


@pytest.mark.parametrize("links_per_task", [40, 1000], ids=["contracted", "at once"])
def test_long_chain_and_star_graphs_each_have_one_root(spark, links_per_task):
    chain = random.Random(1).sample(range(-300, 0), 300)
    star = list(range(100))
    edges = [*pairwise(chain), *((50, node) for node in star)] * 2
    roots_df = find_component_roots(make_df(spark, edges, EDGES_SCHEMA), links_per_task)
    components_df = (
        roots_df.groupBy("root").agg(F.sort_array(F.collect_list("node"))).drop("root")
    )
    assert_rows_equal(components_df, [(sorted(chain),), (star,)])


@pytest.mark.parametrize("settled", [0, 75, 90])
def test_skewed_bucket_splits_into_small_tiles_and_emits_each_pair_once(spark, settled):
    buckets = {1: range(90), 2: range(88, 92), 3: [7]}
    members = [(bucket, node) for bucket in buckets for node in buckets[bucket]]
    tiles_df = assign_tiles(
        make_df(spark, members, "bucket long, node long"), 10, F.col("node") < settled
    )
    assert tiles_df.groupBy("tile").count().agg(F.max("count")).first()[0] < 40

    def iter_pair_batches(batch):
        for left, right in iter_candidate_pairs(batch):
            yield pa.record_batch(
                {"node": batch["node"].take(left), "other": batch["node"].take(right)}
            )

    pairs_df = map_tiles(tiles_df, iter_pair_batches, EDGES_SCHEMA).selectExpr(
        "least(*)", "greatest(*)"
    )
    all_pairs = [pair for nodes in buckets.values() for pair in combinations(nodes, 2)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            pairs_df, [pair for pair in all_pairs if max(pair) >= settled]
        )
