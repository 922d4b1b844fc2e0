"""Tests for edit fingerprints: sensitivity to edits and near-duplicate detection."""

import math
import random
from collections import Counter
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    edge_case_rows,
    documents,
    random_text,
    brute_force_component_ids,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df
from tickertone.llm import edit_embedding
from tickertone.llm.edit_distance import edit_distance
from tickertone.llm.edit_embedding import (
    compute_fingerprints,
    likeness,
    cluster_near_duplicates,
    with_comparison,
)


def apply_random_edits(text, num_edits, seed=0):
    """Insert, delete or replace characters at random positions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def agreement(left, right):
    return sum(a == b for a, b in zip(left, right)) / len(left)


def mean_fingerprint_similarity(texts, other_texts):
    return mean(
        map(agreement, compute_fingerprints(texts), compute_fingerprints(other_texts))
    )


def test_fingerprints_are_independent_of_batching():
    texts = ["", "a", "😀" * 300, random_text(1, 50), random_text(2, 3000)]
    assert compute_fingerprints(texts) == [
        compute_fingerprints([text])[0] for text in texts
    ]
    assert set(compute_fingerprints([""])[0]) == {"0"}


def reference_fingerprint(text):
    length_jitters, advance_bits, digit_table = edit_embedding.shared_randomness()
    cyclic_codes = [ord(char) % 251 for char in text * 60]
    multiplier = 0x9E3779B97F4A7C15

    def compute_hash_distance(pos, ngram_length, walk):
        mixed = (
            int.from_bytes(bytes(cyclic_codes[pos : pos + ngram_length]), "little")
            * multiplier
            % 2**64
        )
        hashed = (mixed ^ mixed >> 32) * multiplier % 2**64 >> 32
        return (hashed * 2**32 + pos - walk * (2**64 // 48)) % 2**64

    for walk, jitter in enumerate(length_jitters):
        ngram_length = min(max(int(math.log2(len(text)) + jitter) - 1, 2), 8)
        pos = min(
            range(len(text)), key=lambda i: compute_hash_distance(i, ngram_length, walk)
        )
        walk_output = []
        for step in range(7 * ngram_length):
            walk_output.append(cyclic_codes[pos])
            pos += int(advance_bits[step, walk, cyclic_codes[pos]])
        for sample in range(10):
            yield f"{digit_table[sample, walk, walk_output[(sample + 1) * len(walk_output) // 10 - 1]]:x}"


def test_fingerprints_match_reference_implementation():
    texts = ["a", "ab" * 9, "😀 é" * 30, random_text(1, 20), random_text(2, 150)]
    assert compute_fingerprints(texts) == [
        "".join(reference_fingerprint(text)) for text in texts
    ]


@pytest.mark.parametrize("words", [3, 10, 40, 150, 1000])
def test_banding_has_high_recall_at_ten_percent_edit_rate(words):
    def has_shared_band(left, right):
        return any(
            left[i : i + 10] == right[i : i + 10] for i in range(0, len(left), 10)
        )

    texts = [random_text(seed, words) for seed in range(200)]
    edited = [
        apply_random_edits(text, len(text) // 10, seed)
        for seed, text in enumerate(texts)
    ]
    assert (
        mean(
            map(
                has_shared_band,
                compute_fingerprints(texts),
                compute_fingerprints(edited),
            )
        )
        >= 0.9
    )


def test_similarity_decreases_with_edit_distance():
    texts = [random_text(seed, 400) for seed in range(40)]
    sim_at_1, sim_at_10, sim_at_100 = (
        mean_fingerprint_similarity(
            texts,
            [
                apply_random_edits(text, num_edits, seed)
                for seed, text in enumerate(texts)
            ],
        )
        for num_edits in (1, 10, 100)
    )
    assert (
        sim_at_1
        > 0.95
        > sim_at_10
        > 0.7
        > sim_at_100
        > 0.2
        > mean_fingerprint_similarity(texts, texts[::-1])
    )


def test_start_and_end_of_long_text_are_weighted_equally():
    texts = [random_text(seed, 9000) for seed in range(6)]
    edited = [text[: 2 * len(text) // 3] + text[: len(text) // 3] for text in texts]
    assert 0.62 < mean_fingerprint_similarity(texts, edited) < 0.8


def test_similarity_is_fraction_of_matching_digits(spark):
    text = random_text(1, 200)
    baseline, *others = compute_fingerprints(
        [text, text, apply_random_edits(text, 9), "", random_text(2, 200)]
    )
    pairs_df = make_df(
        spark, [(baseline, other) for other in others], "a string, b string"
    )
    assert_rows_equal(
        pairs_df.select(likeness(F.col("a"), F.col("b"))),
        [(agreement(baseline, b),) for b in others],
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text("ab😀", max_size=24), st.text("ab😀", max_size=24), st.integers(0, 14))
def test_edit_distance_matches_reference_implementation(left, right, limit):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abc\0é😁", max_size=24), st.text("abc\0é😁", max_size=24))
def test_outline_distance_is_lower_bound_on_edit_distance(left, right):
    outlines = [
        edit_embedding.spelled_outline(edit_embedding.outline(t)) for t in (left, right)
    ]
    assert outlines[0] == "".join(str(ord(char) % 4) for char in left)
    assert reference_edit_distance(*outlines) <= reference_edit_distance(left, right)


def test_edit_distance_is_exact_for_hundreds_of_edits():
    # Synthetic data: randomly edited, rotated, truncated, extended and unrelated texts.
    text = random_text(1, 120)
    extra = "😀" + random_text(2, 30)
    for variant in (
        apply_random_edits(text, 200),
        text[90:] + text[:90],
        text[150:],
        extra + text,
        extra,
        "",
    ):
        distance = reference_edit_distance(text, variant)
        assert distance > 100
        for pair in (text, variant), (variant, text):
            actual = [
                edit_distance(*pair, distance + margin) for margin in (-1, 0, 1, 1000)
            ]
            assert actual == [None, distance, distance, distance]


def test_pair_is_verified_only_if_it_shares_a_band(spark):
    text = random_text(1, 9000)
    variants = [
        text,
        text[:500] + "###" + text[500:-2],
        text[:-200] + "#" * 200,
        random_text(2, 9000),
    ]
    # Synthetic data: suffixes overwritten up to the edit tolerance, and one character beyond it.
    max_edits = len(text) // 10
    variants += [text[:-size] + "#" * size for size in (max_edits, max_edits + 1)]
    fingerprint, *variant_fingerprints = compute_fingerprints([text, *variants])
    schema = (
        "text string, fingerprint string, other_text string, other_fingerprint string"
    )
    pairs_df = make_df(
        spark,
        [(text, fingerprint, *other) for other in zip(variants, variant_fingerprints)],
        schema,
    )
    assert_rows_equal(
        with_comparison(pairs_df).selectExpr("shared_bands > 0", "edits"),
        [
            (True, 0),
            (True, 5),
            (True, 200),
            (False, None),
            (True, max_edits),
            (True, None),
        ],
    )


def test_clusters_near_duplicates_and_rejects_false_positives(spark):
    originals = [random_text(seed, 600) for seed in range(8)]
    rows = [
        (100 * n + k, apply_random_edits(text, k % 4, k))
        for n, text in enumerate(originals)
        for k in range(12)
    ]
    # Synthetic data: overwritten suffixes of over 100 characters, but under 10% of the text.
    rows += [(50 + k, originals[0][:-120] + "#" * (120 + k)) for k in range(3)]
    # These share bands with the first text but are only within edit tolerance of each other.
    rows += [(900 + k, originals[0][:-400] + "%" * (400 + k)) for k in range(3)]
    clusters_df = cluster_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_rows_equal(
        clusters_df, [(doc_id, doc_id // 100 * 100) for doc_id, _ in rows]
    )


def test_clusters_match_brute_force(spark):
    # Synthetic data: copies edited to either side of the tolerance, a large cluster of
    # near-duplicates, and periodic texts that differ only in their repeat count.
    originals = [random_text(seed, 10 + 5 * seed) for seed in range(25)]
    texts = [
        apply_random_edits(text, len(text) * k // 100, k)
        for text in originals
        for k in (0, 4, 7, 20)
    ]
    texts += [
        apply_random_edits(random_text(99, 80), seed % 15, seed) for seed in range(100)
    ]
    texts += ["ha " * repeats for repeats in [*range(200, 300, 2), 400]]
    tolerance = edit_embedding.EditTolerance()
    expected = brute_force_component_ids(
        range(len(texts)),
        lambda a, b: tolerance.distance(texts[a], texts[b]) is not None,
    )
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert_rows_equal(clusters_df.select("doc_id", "class_id"), enumerate(expected))


def test_shared_header_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    pair_counts = Counter()
    original_close_pairs = edit_embedding._close_pairs

    def spy_close_pairs(pairs_df, contents_df, *args):
        pair_counts[contents_df.columns[-1]] += pairs_df.count()
        return original_close_pairs(pairs_df, contents_df, *args)

    monkeypatch.setattr(edit_embedding, "_close_pairs", spy_close_pairs)
    texts = [random_text(0, 170) + random_text(seed, 170) for seed in range(1, 1601)]
    texts += [apply_random_edits(text, 60) for text in texts[:20]]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"),
        [(n, n % 1600) for n in range(len(texts))],
    )
    assert pair_counts.total() < 10 * len(texts)
    assert 20 <= pair_counts["text"] < 100


def test_handles_edge_case_rows(spark):
    ids, texts, _ = zip(*edge_case_rows())
    assert_rows_equal(
        cluster_near_duplicates(
            with_conflicting_columns(documents(spark, edge_case_rows()))
        ),
        zip(ids, compute_fingerprints(text or "" for text in texts), [1, 1, *ids[2:]]),
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
