"""Test source mixing against hand-computed targets and word counts of the output."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.support import edge_case_rows, documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tickertone.llm import mixing, packing, queries, simhash

SOURCE_SIZES = {"a": 100, "b": 500, "c": 2400, None: 1000}
RECIPE = mixing.MixConfig(volume=1.5, block_words=16, shard_blocks=50)


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents in which every word is unique and prefixed with its source."""
    rows = [
        (start, " ".join(f"{source}:{n}" for n in range(start, start + 25)), source)
        for source, size in SOURCE_SIZES.items()
        for start in range(0, size, 25)
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.plan_mix(docs, mixing.weight_round_robin([5, 2, 1]), RECIPE)


def count_words(rows):
    return Counter(word for row in rows for word in row.text.split())


def test_redistributes_excess_until_no_source_exceeds_its_cap(mix):
    # 6000 words weighted 5:2:1:5. Sources a and null hit their caps immediately, and b after the
    # first redistribution.
    totals_df = mix.usage().groupBy("source_size", "target").sum("taken")
    assert_rows_equal(
        totals_df,
        [
            (100, 200.0, 200),
            (500, 1000.0, 1000),
            (2400, 2800.0, 2800),
            (1000, 2000.0, 2000),
        ],
    )


def test_blocks_are_full_and_words_repeat_only_after_source_is_exhausted(mix, docs):
    blocks = mix.blocks(docs).collect()
    assert all(len(block.text.split()) == block.n_words <= 16 for block in blocks)
    assert sum(block.n_words < 16 for block in blocks) <= 2 * len(SOURCE_SIZES)
    repeats = Counter((word[0], count) for word, count in count_words(blocks).items())
    assert repeats == {
        ("a", 2): 100,
        ("b", 2): 500,
        ("c", 2): 400,
        ("c", 1): 2000,
        ("N", 2): 1000,
    }
    for shard in range(8):
        shard_blocks = [block for block in blocks if block.shard == shard]
        assert sorted(block.slot for block in shard_blocks) == list(
            range(len(shard_blocks))
        )
        assert (
            0.2
            < sum(block.source == "c" for block in shard_blocks) / len(shard_blocks)
            < 0.75
        )


def test_sampled_documents_and_blocks_contain_same_words(mix, docs):
    sampled_df = mix.taken_documents(docs)
    assert sampled_df.dtypes == docs.dtypes
    rows = sampled_df.collect()
    assert count_words(rows) == count_words(mix.blocks(docs).collect())
    assert all(row.n_chars == len(row.text) for row in rows)


def test_each_row_is_a_contiguous_span_of_its_document(spark):
    text = " ".join(f"w{i}" for i in range(2000))
    docs = documents(spark, [(1, text)])
    mix = mixing.plan_mix(
        docs, mixing.weight_round_robin([1]), mixing.MixConfig(0.5, block_words=10)
    )
    passages = [row.text for row in mix.taken_documents(docs).select("text").collect()]
    assert (
        len(passages) > 20 and sum(len(passage.split()) for passage in passages) == 1000
    )
    assert all(passage in text for passage in passages)
    assert not any(first + second in text for first in passages for second in passages)


def test_usage_matches_output_word_counts(mix, docs):
    word_counts = Counter()
    for row in mix.taken_documents(docs).select("doc_id", "source", "text").collect():
        word_counts[row.doc_id, SOURCE_SIZES[row.source]] += len(row.text.split())
    usage_df = mix.usage().select("doc_id", "source_size", "taken")
    assert_rows_equal(
        usage_df, [(*doc_key, count) for doc_key, count in word_counts.items()]
    )


def test_sample_targets_match_reference_implementation(spark, sample_data):
    sizes = Counter()
    for row in spark.read.parquet(f"{sample_data}/documents.parquet").collect():
        sizes[row.source] += len((row.text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        dict(zip(sorted_sources, cycle([5, 2, 1]))),
        {},
        1.5 * sizes.total(),
    )
    while over_cap := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        targets[over_cap[0]], budget = (
            2.0 * sizes[over_cap[0]],
            budget - 2 * sizes[over_cap[0]],
        )
        del weights[over_cap[0]]
    targets.update(
        {source: budget * weights[source] / sum(weights.values()) for source in weights}
    )
    assert_rows_equal(
        queries.source_mix(spark, sample_data)
        .groupBy("source_size", "target")
        .sum("taken"),
        [(sizes[source], target, round(target)) for source, target in targets.items()],
    )


def test_readme_example_chains_dedup_mixing_and_packing(spark, sample_data):
    docs = simhash.drop_near_duplicates(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    mix = mixing.plan_mix(docs, mixing.weight_by_name({"books": 3}, default=1))
    pieces_df = packing.split_into_pieces(mix.taken_documents(docs), end_id=50256)
    assert packing.build_sequences(packing.pack_pieces(pieces_df)).count() > 100


def test_mix_is_independent_of_input_partitioning(mix, docs):
    repartitioned_mix = mixing.plan_mix(
        docs.repartition(5), mixing.weight_round_robin([5, 2, 1]), RECIPE
    )
    assert_rows_equal(repartitioned_mix.blocks(docs), mix.blocks(docs))


def test_sources_can_be_weighted_by_name(docs):
    mix = mixing.plan_mix(
        docs, mixing.weight_by_name({"b": 1, None: 3}), mixing.MixConfig(volume=0.1)
    )
    totals_df = mix.usage().groupBy("source_size").sum("taken")
    assert_rows_equal(totals_df, [(100, 0), (500, 100), (2400, 0), (1000, 300)])


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_bijective_and_differ_by_key(spark, size):
    permuted_columns = (
        mixing.permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in "ab"
    )
    first, second = zip(*spark.range(size).select(*permuted_columns).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(a == b for a, b in zip(first, second)) < 6


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, "", None)], []], ids=["awkward", "wordless", "none"]
)
def test_usage_accounts_for_every_input_row(spark, rows):
    docs = documents(spark, rows)
    mix = queries.build_training_mix(docs)
    usage = mix.usage().collect()
    for output_df in (mix.blocks(docs), mix.taken_documents(docs)):
        num_words = sum(len(row.text.encode().split()) for row in output_df.collect())
        assert num_words == sum(row.taken for row in usage)
    sizes = [len((text or "").encode().split()) for _, text, _ in rows]
    assert Counter(row[:2] for row in usage) == Counter(
        zip((row[0] for row in rows), sizes)
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    assert sum(row.taken for row in usage) == pytest.approx(1.5 * sum(sizes), abs=2)
