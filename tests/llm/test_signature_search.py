"""Test ranked search against brute-force scoring of every document for every benchmark item."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    assert_query_matches_sql,
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df
from tickertone.llm.signature_search import build_index
from tickertone.llm.tables import BENCHMARK_SCHEMA


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


class BruteForceSearch:
    def __init__(self, rows):
        self.docs = [
            (row[0], counts) for row in rows if (counts := count_terms(row[1]))
        ]
        self.holders = Counter(term for _, counts in self.docs for term in counts)
        self.total = sum(counts.total() for _, counts in self.docs)

    def weights(self, text):
        ratios = {
            t: (2 * len(self.docs) + 2) / (2 * self.holders[t] + 1)
            for t in count_terms(text)
        }
        return {
            term: math.floor(1000 * math.log(ratio)) for term, ratio in ratios.items()
        }

    def scores(self, text):
        weights = self.weights(text)
        for doc_id, tf in self.docs:
            length_norm = 10 + 90 * tf.total() * len(self.docs) // self.total
            term_scores = (
                w * (10**9 * tf[t] // (1000 * tf[t] + 8 * length_norm))
                for t, w in weights.items()
            )
            yield doc_id, sum(term_scores)

    def search(self, items, top_k=10):
        for item_id, text in items:
            hits = sorted(
                self.scores(text),
                key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
            )
            yield from (
                (item_id, rank, *hit)
                for rank, hit in enumerate(hits[:top_k], 1)
                if hit[1]
            )


def generate_skewed_texts(seed, count, max_words):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(2000)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


def test_sample_corpus_matches_reference_sql(spark, sample_data):
    assert_query_matches_sql(spark, "benchmark_matches", sample_data)


@pytest.mark.parametrize("top, block_terms", [(1, 10_000), (10, 60)])
def test_results_are_exact_with_many_tied_scores(spark, top, block_terms):
    texts = generate_skewed_texts(1, 400, 300)
    rows = list(enumerate(texts + [texts[7]] * 200))
    items = list(enumerate([*generate_skewed_texts(2, 12, 12), texts[7]]))
    index = build_index(documents(spark, rows).repartition(3))
    assert_rows_equal(
        index.search(make_df(spark, items, BENCHMARK_SCHEMA), top, block_terms),
        BruteForceSearch(rows).search(items, top),
    )


def test_score_upper_bounds_hold_and_prune_most_documents(spark):
    rows = list(enumerate(generate_skewed_texts(3, 1000, 300)))
    texts = generate_skewed_texts(4, 8, 30)
    index = build_index(documents(spark, rows))
    reference = BruteForceSearch(rows)
    query_weights = spark.sparkContext.broadcast(
        [reference.weights(text) for text in texts]
    )
    bound_rows = (
        index.bounds(query_weights, {}, None)
        .join(index.texts.drop("text"), "key")
        .collect()
    )
    bounds = Counter({(row.query, row.doc_id): row.bound for row in bound_rows})
    candidate_count = 0
    for query_id, text in enumerate(texts):
        scores = dict(reference.scores(text))
        assert all(
            bounds[query_id, doc_id] >= score for doc_id, score in scores.items()
        )
        top_k_threshold = sorted(scores.values())[-10]
        candidate_count += sum(
            bounds[query_id, doc_id] >= top_k_threshold for doc_id in scores
        )
    assert candidate_count < 0.1 * len(rows) * len(texts)


def test_handles_edge_case_documents_and_items(spark):
    rows = [*edge_case_rows(), (None, "TWO_words"), (9, "école " * 50_000)]
    items = [
        (1, None),
        (2, "?!"),
        (None, "Two, two"),
        (3, "ÉCOLE no"),
        (3, "école"),
        (4, "absent"),
    ]
    items += [
        (5, random_text(3, 20_000)),
        (6, random_text(1, 9)),
        (6, random_text(1, 9)),
    ]
    index = build_index(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        index.search(with_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA))),
        BruteForceSearch(rows).search(items),
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_documents_or_items_return_no_rows(spark, rows, items):
    index = build_index(documents(spark, rows))
    assert index.search(make_df(spark, items, BENCHMARK_SCHEMA)).collect() == []
