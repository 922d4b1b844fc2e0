"""Toxicity scoring with multiple-instance learning: sentence scores learnt from document labels.

A sentence's toxicity probability is a logistic function of its *terms*: its words and their
*stems*, such as ``idiot-``, which group inflected forms. A document is toxic if any sentence is
(noisy-OR), with a small *leak* probability that accounts for unmodelled causes.
Fitting this model to document labels yields sentence scores, which locate the toxic content.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.joins import broadcast_if_small
from tickertone.llm.components import UnionFind
from tickertone.llm.simhash import MAX_DISTANCE, simhash
from tickertone.llm.workers import map_batches, with_text_results
from tickertone.sources.scratch import materialize

THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 20_000
PENALTY = 10.0
STEM_LENGTHS = (3, 5, 7)

_SENTENCE_PATTERN = re.compile(r"[^\s.!?。！？][^\n.!?。！？]*[.!?。！？]*")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_STEM_MARKER = "-"
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR parameters in log-odds: term weights, sentence bias and document leak."""

    weights: Mapping[str, float] = field(default_factory=dict)
    bias: float = -20.0
    leak: float = -7.0

    def assess(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the text's score and the ``(start, end, score)`` of each offending sentence.

        Only a sentence's hazard above the bias baseline counts, so length alone adds no toxicity.
        """
        hazard, spans = _softplus(self.leak), []
        matched_terms = self.weights.keys() & _extract_terms(text)
        for sentence in _SENTENCE_PATTERN.finditer(text) if matched_terms else ():
            if weight_sum := math.fsum(
                map(self.weights.get, matched_terms & _extract_terms(sentence[0]))
            ):
                excess_hazard = _softplus(self.bias + weight_sum) - _softplus(self.bias)
                hazard += excess_hazard
                spans.append((*sentence.span(), -math.expm1(-excess_hazard)))
        score = -math.expm1(-hazard)
        max_span_score = max((span[2] for span in spans), default=0)
        cutoff = min(THRESHOLD, max_span_score) if score >= THRESHOLD else THRESHOLD
        return score, [span for span in spans if span[2] >= cutoff]


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Fit a model on the full texts of a random sample of up to ``max_documents`` labelled ids.

    ``labels`` has ``doc_id`` and ``toxic`` columns; rows with a null in either are skipped. An id
    is toxic if any of its labels is, and an id with several texts uses the lexicographic maximum.
    Duplicate texts with the same label count once, since otherwise every word of a frequently
    duplicated insult would be learnt as toxic. For the same reason, each cluster of near-duplicates
    with the same label has a total sample weight of one.

    Any term associated with toxic documents can get a weight; the vocabulary size is not capped.
    The L1 ``penalty`` performs feature selection: it is divided by the squared association
    strength, so terms that appear in toxic texts by chance get zero weight.
    Without both toxic and clean examples, the model classifies nothing as toxic.
    """
    sampled_labels = materialize(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    examples = _with_sample_weights(examples)
    vocabulary = _select_predictive_terms(examples, penalty)
    if not vocabulary:
        return ToxicityModel()
    terms = vocabulary["term"].to_pylist()
    penalties = vocabulary["penalty"].to_numpy()
    bags = materialize(_build_bags(examples, terms))
    *weights, bias, leak = _fit_with_active_set(
        bags, penalties, vocabulary["is_strong"].to_numpy()
    ).tolist()
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights) if weight > 0
    }
    return ToxicityModel(nonzero_weights, bias, leak)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxicity ``score``, from 0 to 1, and its ``offending`` sentence spans.

    Offending sentences are those that reach the threshold individually, or the highest-scoring ones
    if only the combined score does. Offsets are in code points and end-exclusive. A null or empty
    text scores the leak probability. Long texts are scored in linear time without truncation. All
    rows are preserved, including duplicates, and empty input returns no rows.
    """
    fields = (
        "score double, offending array<struct<start: int, end: int, score: double>>"
    )
    return with_text_results(docs, lambda texts: map(model.assess, texts), fields)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the toxicity threshold, with their columns unchanged."""
    scored = with_toxicity(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter(F.col("score") < THRESHOLD).select("document.*")


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add the sample weight ``share``: 1 / the size of the same-label near-duplicate cluster.

    Weights are decimals so that their sums do not depend on row order.
    """
    hashed = with_text_results(
        examples, lambda texts: zip(map(simhash, texts)), "bits bigint"
    )
    members = hashed.drop("text").toArrow()
    cluster_ids = (
        2 * _cluster_fingerprints(members["bits"].to_numpy())
        + members["toxic"].to_numpy()
    )
    sizes = pa.table(
        {"doc_id": members["doc_id"], "copies": np.bincount(cluster_ids)[cluster_ids]}
    )
    sample_weights = examples.sparkSession.createDataFrame(sizes).select(
        "doc_id", (1 / F.col("copies")).cast("decimal(18, 15)").alias("share")
    )
    return examples.join(F.broadcast(sample_weights), "doc_id")


def _cluster_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Return each SimHash's cluster id, using single-linkage clustering on Hamming distance."""
    distinct, inverse = np.unique(fingerprints.view(np.uint64), return_inverse=True)
    union_find = UnionFind(np.arange(len(distinct)))
    for index, bits in enumerate(distinct):
        neighbours = np.flatnonzero(
            np.bitwise_count(distinct[:index] ^ bits) <= MAX_DISTANCE
        )
        union_find.join(neighbours, np.full_like(neighbours, index))
    return union_find.roots()[inverse]


def _extract_terms(text: str) -> set[str]:
    words = set(_WORD_PATTERN.findall(text.casefold()))
    return words.union(
        [
            word[:size] + _STEM_MARKER
            for size in STEM_LENGTHS
            for word in words
            if len(word) > size
        ]
    )


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, dropping the text column."""
    tokenized = with_text_results(
        df, lambda texts: zip(map(_extract_terms, texts)), "terms array<string>"
    )
    return tokenized.withColumn("term", F.explode("terms")).drop("text", "terms")


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return the words in toxic texts and the stems shared by at least two of those words.

    A stem from a single word adds no signal and causes false positives: "train" would match "trash".
    """
    is_stem = F.col("term").endswith(_STEM_MARKER)
    words = (
        _explode_terms(examples.filter("toxic").select("text"))
        .filter(~is_stem)
        .distinct()
    )
    term_counts = _explode_terms(words.toDF("text")).groupBy("term").count()
    return term_counts.filter(~is_stem | (F.col("count") > 1)).select("term")


def _select_predictive_terms(examples: DataFrame, penalty: float) -> pa.Table | None:
    """Return each ``term`` whose toxic rate exceeds the base rate, with its L1 ``penalty``.

    Each toxic example contributes a gradient of magnitude below one to a weight. A term whose
    penalty is at least its toxic example count is therefore zero in every optimum and is pruned.
    ``is_strong`` marks terms whose toxic rate is high enough to reach the threshold on their own.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    weighted_counts = [
        F.sum(F.when(condition, F.col("share")).otherwise(0)).cast("double").alias(name)
        for name, condition in (("toxic", toxic), ("clean", ~toxic))
    ]
    base_rate = (
        examples.agg(*weighted_counts).select(toxic / (toxic + clean)).first()[0]
    )
    if base_rate in (None, 0, 1):
        return None

    def log_ratio_term(count: Column, rate: float) -> Column:
        return F.when(
            count > 0, count * F.ln(count / ((toxic + clean) * rate))
        ).otherwise(0)

    log_likelihood_ratio = log_ratio_term(toxic, base_rate) + log_ratio_term(
        clean, 1 - base_rate
    )
    excess_risk = (toxic / (toxic + clean) - base_rate) / (1 - base_rate)
    return (
        _explode_terms(examples)
        .groupBy("term")
        .agg(*weighted_counts)
        .filter((excess_risk > 0) & (toxic * log_likelihood_ratio**2 > penalty))
        .join(_find_candidate_terms(examples), "term", "left_semi")
        .withColumns(
            {
                "penalty": penalty / log_likelihood_ratio**2,
                "is_strong": excess_risk >= THRESHOLD,
            }
        )
        .drop("toxic", "clean")
        .toArrow()
        .sort_by("term")
    )


def _build_bags(examples: DataFrame, terms: list[str]) -> DataFrame:
    """Encode each example as term ids per sentence; ``plain`` counts sentences with no known term."""
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def encode_bag(text: str) -> tuple[list[list[int]], int]:
        matches = (
            term_to_id.keys() & _extract_terms(sentence)
            for sentence in _SENTENCE_PATTERN.findall(text)
        )
        encoded = [
            sorted(map(term_to_id.get, sentence_terms)) for sentence_terms in matches
        ]
        return list(filter(None, encoded)), encoded.count([])

    fields = "sentences array<array<int>>, plain int"
    bags = with_text_results(examples, lambda texts: map(encode_bag, texts), fields)
    return bags.select(
        "doc_id", "toxic", F.col("share").cast("double"), "sentences", "plain"
    )


def _fit_with_active_set(
    bags: DataFrame, penalties: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Fit all term weights, the bias and the leak, with ``is_active`` as the initial active set.

    The solution is sparse, so only active terms are fitted. Spark then sums every term's gradient
    over all examples, and terms whose negative gradient exceeds their penalty become active. This
    repeats until no inactive term would improve the fit with a nonzero weight.
    """
    while True:
        params = np.zeros(len(penalties) + 2)
        active_params = _fit_noisy_or(
            _restrict_to_active_terms(bags, is_active), penalties[is_active]
        )
        params[np.r_[is_active, True, True]] = active_params
        should_activate = ~is_active & (
            _compute_term_gradients(bags, params) + penalties < 0
        )
        if not should_activate.any():
            return params
        is_active = is_active | should_activate


def _restrict_to_active_terms(bags: DataFrame, is_active: np.ndarray) -> pa.Table:
    """Collect the bags with inactive terms removed and active terms reindexed from zero."""

    def drop_inactive_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        new_ids = np.cumsum(is_active, dtype=np.int32) - 1
        for batch in batches:
            bag_ids, sentence_ids, term_ids = _flatten_term_occurrences(
                batch["sentences"]
            )
            mask = is_active[term_ids]
            active_sentence_ids, lengths = np.unique(
                sentence_ids[mask], return_counts=True
            )
            counts = np.bincount(bag_ids[active_sentence_ids], minlength=len(batch))
            dropped_counts = batch["sentences"].value_lengths().to_numpy() - counts
            sentences = _to_list_array(
                _to_list_array(pa.array(new_ids[term_ids[mask]]), lengths), counts
            )
            plain_counts = pa.array(
                batch["plain"].to_numpy() + dropped_counts, pa.int32()
            )
            other_columns = batch.drop_columns(["sentences", "plain"])
            yield other_columns.append_column("sentences", sentences).append_column(
                "plain", plain_counts
            )

    return (
        map_batches(bags, drop_inactive_terms, bags.schema.toDDL())
        .toArrow()
        .sort_by("doc_id")
    )


def _compute_term_gradients(bags: DataFrame, params: np.ndarray) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood with respect to each term weight."""

    def sum_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grads = (
            _make_gradient_fn(pa.table(batch))(params[:-2], *params[-2:])
            for batch in batches
        )
        total = sum(grads, np.zeros_like(params))[:-2]
        yield pa.record_batch(
            {"term": np.flatnonzero(total), "slope": total[total != 0]}
        )

    partial_sums = map_batches(
        bags, sum_partition_gradients, "term bigint, slope double"
    )
    totals = partial_sums.groupBy("term").agg(F.sum("slope").alias("slope")).toArrow()
    return np.bincount(
        totals["term"].to_numpy(), totals["slope"].to_numpy(), len(params) - 2
    )


def _flatten_term_occurrences(sentences: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the bag id of each sentence, and the sentence id and term id of each occurrence."""
    flat = sentences.flatten()
    arrays = (
        sentences.value_parent_indices(),
        flat.value_parent_indices(),
        flat.flatten(),
    )
    return tuple(array.to_numpy() for array in arrays)


def _to_list_array(items: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, lengths.cumsum()], pa.int32()), items
    )


def _make_gradient_fn(
    bags: pa.Table,
) -> Callable[[np.ndarray, float, float], np.ndarray]:
    """Build the negative log-likelihood gradient function for the term weights, bias and leak."""
    bag_ids, sentence_ids, term_ids = _flatten_term_occurrences(
        bags["sentences"].combine_chunks()
    )
    is_toxic, plain_counts, sample_weights = (
        bags[name].to_numpy() for name in ("toxic", "plain", "share")
    )

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        logits = bias + np.bincount(sentence_ids, weights[term_ids], len(bag_ids))
        hazards = plain_counts * _softplus(bias) + _softplus(leak)
        hazards += np.bincount(bag_ids, np.logaddexp(0, logits), len(bags))
        bag_grads = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        sentence_grads = bag_grads[bag_ids] * _sigmoid(logits)
        return np.r_[
            np.bincount(term_ids, sentence_grads[sentence_ids], len(weights)),
            sentence_grads.sum() + bag_grads @ plain_counts * _sigmoid(bias),
            bag_grads.sum() * _sigmoid(leak),
        ]

    return compute_gradient


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray) -> np.ndarray:
    """Fit term weights, bias and leak by maximising the penalised likelihood with projected Adam.

    Weights are non-negative, so benign words cannot offset toxic ones. They are initialised high
    because the gradient vanishes for sentences that score near zero.
    """
    num_terms = len(penalties)
    gradient_fn = _make_gradient_fn(bags)
    params = np.r_[np.full(num_terms, 5.0), -7.0, -3.0]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_TRAINING_STEPS):
        grad = (
            gradient_fn(params[:num_terms], *params[num_terms:])
            + np.r_[penalties, 0, 0]
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:num_terms] = np.maximum(params[:num_terms], 0)
    return params


def _softplus(logit: float) -> float:
    return max(logit, 0) + math.log1p(math.exp(-abs(logit)))


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
