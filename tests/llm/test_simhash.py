"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    edge_case_rows,
    documents,
    random_text,
    brute_force_component_ids,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.plans import written_steps
from tests.support.rows import make_df
from tests.test_query_plans import get_executed_plan
from tickertone import joins
from tickertone.llm import queries, simhash
from tickertone.llm.components import with_components
from tickertone.llm.tables import Corpus


def bit_by_bit(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def expected_component_ids(ids, fingerprints, max_distance=4):
    return brute_force_component_ids(
        ids,
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= max_distance,
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    ids, texts = zip(
        *Corpus(spark, sample_data).documents.select("doc_id", "text").collect()
    )
    fingerprints = list(map(bit_by_bit, texts))
    expected = expected_component_ids(ids, fingerprints)
    assert len(set(expected)) < len(set(fingerprints))
    hex_fingerprints = (f"{value:016x}" for value in fingerprints)
    assert_rows_equal(
        queries.simhash_groups(spark, sample_data), zip(ids, hex_fingerprints, expected)
    )


@pytest.mark.parametrize("distance", [2, 4])
def test_groups_are_exact_at_hamming_distance_threshold(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, positions=range(63)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    neighbours = [
        flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [flip_bits(centres[0], 5, range(30)) for _ in range(200)]
    # These have equal bit counts in every segment, yet differ in all of their bits.
    complements = [0x5555555555555555, ~0x5555555555555555]
    fingerprints = list(
        {*centres, *neighbours, *dense_cluster, *complements, 0, -(2**63)}
    )
    nodes_df = make_df(
        spark, zip(fingerprints, fingerprints), "node long, first_id long"
    )
    groups_df = with_components(
        nodes_df, simhash.build_fingerprint_edges(nodes_df, distance, slice_rows=8)
    )
    assert_rows_equal(
        groups_df.select("node", "component_id"),
        zip(fingerprints, expected_component_ids(fingerprints, fingerprints, distance)),
    )


def test_handles_edge_case_rows(spark):
    ids, texts, _ = zip(*edge_case_rows())
    fingerprints = [(bit_by_bit(text) + 2**63) % 2**64 - 2**63 for text in texts]
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    assert_rows_equal(
        groups_df, zip(ids, fingerprints, expected_component_ids(ids, fingerprints))
    )


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    rows = [
        *edge_case_rows(),
        (None, random_text(1, 30), "web"),
        (9, random_text(3, 20_000) + " more", "web"),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_rows_equal(
        deduped_df,
        with_conflicting_columns(
            documents(spark, [rows[n] for n in (0, 3, 4, 6, 7, 10)])
        ),
    )


def test_dedup_with_few_duplicates_does_not_shuffle_text(spark, sample_data):
    docs_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    assert "Exchange hashpartitioning" not in get_executed_plan(
        simhash.drop_near_duplicates(docs_df)
    )


def test_handles_heavily_skewed_duplicate_group(spark):
    text = F.when(F.col("id") % 3 == 0, "one and the same").otherwise(
        F.md5(F.col("id").cast("string"))
    )
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    group_sizes_df = (
        simhash.find_near_duplicate_groups(docs_df)
        .groupBy("component_id")
        .count()
        .filter("count > 1")
    )
    assert_rows_equal(group_sizes_df, [(0, 10_000)])


def make_duplicate_pairs(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", "md5(string(id DIV 2)) AS text"
    )


def test_grouping_does_not_broadcast_fingerprints_or_buckets(spark):
    with written_steps() as steps:
        groups_df = simhash.find_near_duplicate_groups(
            make_duplicate_pairs(spark, 4000)
        )
    assert not any(
        "Broadcast" in get_executed_plan(step) for step in [*steps, groups_df]
    )
    assert_rows_equal(
        groups_df.drop("fingerprint"), [(n, n - n % 2) for n in range(4000)]
    )


def test_dedup_with_many_duplicates_does_not_broadcast_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    with written_steps() as steps:
        deduped_df = simhash.drop_near_duplicates(make_duplicate_pairs(spark, 4000))
    assert not any(
        "Broadcast" in get_executed_plan(step) for step in [*steps, deduped_df]
    )
    assert_rows_equal(deduped_df.select("doc_id"), [(n,) for n in range(0, 4000, 2)])


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
