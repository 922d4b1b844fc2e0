"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_query_matches_sql,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.test_query_plans import get_executed_plan
from tickertone.llm import substring_dedup
from tickertone.llm.substring_dedup import remove_duplicate_substrings


def brute_force_dedup(rows, window):
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), sorted(removed), retained_words


def assert_matches_brute_force(docs_df, rows, window=20, **options):
    actual = (
        (
            *row[:3],
            [position for span in row.removed for position in range(*span)],
            (row.text or "").encode().split(),
        )
        for row in remove_duplicate_substrings(docs_df, window, **options).collect()
    )
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


def test_sample_corpus_matches_reference_sql(spark, sample_data):
    assert_query_matches_sql(spark, "repeated_passages", sample_data)


@pytest.mark.parametrize("shard_bytes", [2_000, 40_000, 10**9])
def test_finds_overlapping_excerpts_for_any_shard_size(spark, shard_bytes):
    rng = random.Random(1)
    sources = [random_text(seed, 400).split() for seed in range(6)]

    def sample_excerpt():
        start = rng.randrange(400)
        return " ".join(
            rng.choice(sources)[start : start + rng.choice([5, 19, 20, 21, 60, 300])]
        )

    rows = [
        (rng.randrange(10**9), "\n".join(sample_excerpt() for _ in range(3)))
        for _ in range(120)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, shard_bytes=shard_bytes)


@pytest.mark.parametrize(
    "window, words", [(2, "abcdefghijklmnopq"), (7, "abc"), (20, "aaaaab")]
)
def test_handles_small_vocabulary_texts(spark, window, words):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices(words, k=rng.randrange(120)))) for n in range(60)]
    rows += [(60, "x " * 5000), (61, "x y " * 40), (62, "xx " + "x " * (window - 1))]
    assert_matches_brute_force(documents(spark, rows), rows, window, shard_bytes=3_000)


def test_common_phrase_variants_do_not_cause_task_skew(spark, monkeypatch):
    max_group_sizes = []
    original_with_first = substring_dedup._with_first

    def record_max_group_size(*args):
        segments_df = original_with_first(*args)
        max_group_sizes.append(
            segments_df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return segments_df

    monkeypatch.setattr(substring_dedup, "_with_first", record_max_group_size)
    rng = random.Random(3)
    rows = [
        (n, f"{rng.randrange(900)} {random_text(0, 19)} {rng.randrange(900)}")
        for n in range(2000)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, shard_bytes=40_000)
    assert len(max_group_sizes) == 2 and max(max_group_sizes) < 50


def test_whitespace_is_preserved_and_windows_do_not_span_documents(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc\n\ny z "), (3, "q a b"), (4, "c  A b c\n")]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows), window_words=3).select(
            "doc_id", "text"
        ),
        [rows[0], (2, " x\ty z "), *rows[2:]],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (None, random_text(1, 25)),
        (7, random_text(3, 10_000)),
        (8, "a\0b é " * 30),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_matches_brute_force(docs_df, rows, shard_bytes=20_000)
    texts_df = (
        remove_duplicate_substrings(docs_df)
        .filter("doc_id BETWEEN 1 AND 3")
        .select("doc_id", "text")
    )
    assert_rows_equal(texts_df, [row[:2] for row in rows[:3]])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aé \t\n\v\f\r\0\x1c\xa0", max_size=9).map(str.encode), min_size=1)
)
def test_word_stream_matches_whitespace_split(texts):
    stream, word_counts = substring_dedup._build_word_stream(texts)
    assert stream == b" ".join([b"", *b" ".join(texts).split(), b""])
    assert word_counts.tolist() == [len(text.split()) for text in texts]


def test_phrases_are_split_across_automata_by_size_limit(monkeypatch):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_BYTES", 10)
    automata = substring_dedup._build_automata(
        [b" a b ", b" b c ", b" c d ", b" a ", b" d e "]
    )
    matches = [
        sorted(phrase_id for _, phrase_id in automaton.iter(" a b c d "))
        for automaton in automata
    ]
    assert matches == [[0, 1], [2, 3]]


def test_texts_are_shuffled_once_and_no_step_is_recomputed(spark, sample_data):
    plan = get_executed_plan(
        remove_duplicate_substrings(
            spark.read.parquet(f"{sample_data}/documents.parquet")
        )
    )
    assert plan.count("FileScan") == plan.count("FlatMapGroupsInArrow") == 1
    assert plan.count("FlatMapCoGroupsInArrow") == 3
