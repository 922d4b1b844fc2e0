"""Test the toxicity model on held-out documents. Insults are injected into synthetic sentences."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    edge_case_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df
from tickertone.llm import queries, toxicity
from tickertone.llm.tables import Corpus

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["buffoon!", "muppet.", "Quack?", "muppetry."]


def random_sentences(seed, count):
    return " ".join(random_text(1000 * seed + i, 6) + "." for i in range(count))


@pytest.fixture(scope="module")
def model(spark):
    endings = [INSULTS[n % 4] if n % 5 == 0 else "." for n in range(400)]
    texts = [
        f"{random_sentences(n, n % 7)} {random_text(-n, 3)} {end} Bye."
        for n, end in enumerate(endings)
    ]
    labels = [(n, int((n % 5 == 0) != (n % 97 == 1))) for n in range(400)]
    labels += [(0, 0), (2, None), (None, 1), (999, 1)]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows()])
    return toxicity.train(
        with_conflicting_columns(docs_df), make_df(spark, labels, LABELS_SCHEMA)
    )


def harmless(odds):
    return 1 / (1 + math.exp(odds))


def test_scores_match_reference_noisy_or(spark):
    rng = random.Random(1)
    weights = {"oaf": 6.5, "dim": 3.0, "you": 0.5}
    model = toxicity.ToxicityModel(weights, bias=-6.0, leak=-4.0)
    words = [*weights, *"abcdefghi"]
    texts = [
        [rng.choices(words, k=rng.randint(1, 5)) for _ in range(n % 7)]
        for n in range(200)
    ]

    def reference_score(sentences):
        logits = (
            -6.0 + sum(weights.get(word, 0) for word in set(sentence))
            for sentence in sentences
        )
        return 1 - harmless(-4.0) * math.prod(
            harmless(logit) / harmless(-6.0) for logit in logits
        )

    docs_df = documents(
        spark, enumerate(". ".join(map(" ".join, text)) for text in texts)
    )
    scores_df = toxicity.with_toxicity(docs_df, model).select("doc_id", "score")
    assert_rows_equal(scores_df, enumerate(map(reference_score, texts)))


def test_gradient_matches_finite_differences_of_noisy_or_loss():
    rng = random.Random(2)
    bags = [
        {
            "sentences": [
                rng.sample(range(5), rng.randint(1, 3)) for _ in range(n % 4)
            ],
            "plain": n % 5,
            "toxic": n % 3 == 0,
            "share": 1 / rng.randint(1, 3),
        }
        for n in range(60)
    ]

    def loss(params):
        *weights, bias, leak = params
        for bag in bags:
            logits = [
                bias + sum(weights[term] for term in terms)
                for terms in bag["sentences"]
            ]
            clean_prob = math.prod(
                map(harmless, [*logits, *[bias] * bag["plain"], leak])
            )
            yield -bag["share"] * math.log(
                1 - clean_prob if bag["toxic"] else clean_prob
            )

    params = np.array([0.0, 0.5, 1.0, 2.0, 4.0, -3.0, -2.0])
    numerical_gradient = [
        (sum(loss(params + step)) - sum(loss(params - step))) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    gradient_fn = toxicity._make_gradient_fn(pa.Table.from_pylist(bags))
    assert gradient_fn(params[:-2], *params[-2:]) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_learns_toxic_sentence_spans_from_document_labels(spark, model):
    text = f"😀 {random_sentences(500, 900)} Utter MUPPETS! {random_sentences(501, 3)}"
    (row,) = toxicity.with_toxicity(documents(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[span.start : span.end] for span in row.offending] == ["Utter MUPPETS!"]


def test_drop_toxic_preserves_long_and_edge_case_clean_rows(spark, model):
    clean_rows = [*edge_case_rows(), (7, random_sentences(600, 900))]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (8, INSULTS[0]), (None, INSULTS[2])])
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs_df, model),
        with_conflicting_columns(documents(spark, clean_rows)),
    )


def test_length_alone_does_not_increase_score(model):
    assert model.assess("Good morning. " * 50_000) == model.assess("")


def test_words_sharing_a_prefix_with_one_insult_are_not_toxic(model):
    assert model.assess("Buffoon!")[0] > 0.5
    assert model.assess("The buffet and the buffer are of high quality. " * 20)[0] < 0.5


def test_duplicate_toxic_examples_do_not_change_model(spark):
    texts = [
        f"{random_sentences(n, 2)} {'' if n % 5 else INSULTS[0]}" for n in range(100)
    ]

    def train_model(texts):
        labels = [(n, int(INSULTS[0] in text)) for n, text in enumerate(texts)]
        return toxicity.train(
            documents(spark, enumerate(texts)), make_df(spark, labels, LABELS_SCHEMA)
        )

    assert train_model(texts + texts[:1] * 50) == train_model(texts)


def test_near_duplicates_of_long_toxic_text_do_not_dominate_training(spark):
    texts = [
        f"{random_sentences(n, 2)} {'' if n % 5 else INSULTS[n % 4]}"
        for n in range(1000)
    ]
    # Synthetic near-duplicates of one long toxic text, each missing a different word.
    words = random_sentences(2000, 300).split()
    texts += [" ".join([*words[:n], *words[n + 1 :], INSULTS[0]]) for n in range(300)]
    labels = [(n, int(n >= 1000 or n % 5 == 0)) for n in range(len(texts))]
    model = toxicity.train(
        documents(spark, enumerate(texts)), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert all(model.assess(text)[0] > 0.5 for text in [*INSULTS, texts[-1]])
    assert all(
        model.assess(random_sentences(3000 + n, 20))[0] < 0.5 for n in range(100)
    )


def test_learns_words_that_are_toxic_only_in_combination(spark):
    endings = [
        "Utter clown!",
        *["Utter calm.", "A clown.", "Utter calm. A clown."] * 2,
        "",
        "",
        "",
    ]
    texts = [f"{random_sentences(n, 2)} {endings[n % 10]}" for n in range(1000)]
    labels = [(n, int(n % 10 == 0)) for n in range(1000)]
    model = toxicity.train(
        documents(spark, enumerate(texts)), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert [model.assess(end)[0] > 0.5 for end in endings] == [True] + [False] * 9


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(4, 1)], [(1, 1), (4, 0)]])
def test_drops_no_rows_without_informative_training_examples(spark, labels):
    docs_df = documents(spark, edge_case_rows())
    model = toxicity.train(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert toxicity.drop_toxic(docs_df, model).count() == len(edge_case_rows())


def test_empty_input_returns_no_rows(spark, model):
    assert toxicity.with_toxicity(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    corpus = Corpus(spark, sample_data)
    scores_df = queries.toxicity_scores(spark, sample_data)
    labelled_df = scores_df.join(corpus.labels, "doc_id")
    outcomes = [
        (row.toxic, row.predicted) for row in labelled_df.filter("held_out").collect()
    ]
    assert sum(toxic == predicted for toxic, predicted in outcomes) > 0.93 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) > outcomes.count((0, 1))

    flipped_df = labelled_df.withColumn(
        "toxic", F.expr("if(held_out, 1 - toxic, toxic)")
    )
    flipped_df.select(corpus.labels.columns).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus.documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), scores_df)
