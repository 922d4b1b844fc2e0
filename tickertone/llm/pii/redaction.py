"""Train the PII span classifier and apply it to a corpus in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.pii.boosting import BoostedTrees
from tickertone.llm.pii.candidates import (
    PII_TYPES,
    Span,
    find_strict_spans,
    features,
    find_candidate_spans,
)
from tickertone.llm.tables import unpack_with_text
from tickertone.llm.workers import with_text_results

MAX_TRAINING_CANDIDATES = 200_000
MIN_PRECISION = 0.98

_SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint>"
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree span classifier with a redaction probability threshold per PII type."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def find(self, text: str) -> list[tuple[str, int, int, float, bool]]:
        """Return ``(kind, start, end, probability, is_certain)`` spans, sorted by kind and start.

        Strict matches are always included. Candidates are added in descending probability order,
        skipping any that are already fully covered. Ties are broken by kind and position, both
        descending.
        """
        spans = [(*span, 1.0, True) for span in find_strict_spans(text)]
        if accepted := sorted(self._accepted(text), reverse=True):
            covered = np.zeros(len(text), bool)
            for _, start, end, *_ in spans:
                covered[start:end] = True
            for probability, span in accepted:
                if not covered[span.start : span.end].all():
                    covered[span.start : span.end] = True
                    spans.append((*span, probability, False))
        return sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), *span[1:]))

    def _accepted(self, text: str) -> Iterator[tuple[float, Span]]:
        candidates = find_candidate_spans(text)
        while spans := list(islice(candidates, _SCORING_BATCH_SIZE)):
            vectors = np.array([features(text, span) for span in spans])
            for probability, span in zip(
                self.trees.probabilities(vectors).tolist(), spans
            ):
                if probability >= self.thresholds[span.kind]:
                    yield probability, span


def train(
    annotated: DataFrame,
    min_precision: float = MIN_PRECISION,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> PiiModel:
    """Train on ``text`` and its ground-truth ``spans`` (kind, start, end); null means no spans.

    Samples up to ``max_candidates`` candidates. Candidates from a quarter of the texts are held
    out to calibrate probabilities and to select, per PII type, the lowest threshold of at least
    0.5 that meets ``min_precision``. Types with no positive holdout examples use the threshold
    computed across all types. Raises ``ValueError`` if either split lacks positive or negative
    examples.
    """

    def extract_candidates(texts: Iterator[str]) -> Iterator[tuple]:
        for text in texts:
            yield (
                [
                    (span, list(map(int, features(text, span))))
                    for span in find_candidate_spans(text)
                ],
            )

    def matches_candidate(true_span: Column) -> Column:
        return F.struct(*(true_span[name] for name in Span._fields)).cast(
            _SPAN_TYPE
        ) == F.col("span")

    fields = f"candidates array<struct<span: {_SPAN_TYPE}, features: array<int>>>"
    # Texts that differ only in their digits are assigned to the same split.
    split_key = F.xxhash64(F.regexp_replace("text", "[0-9]", "")).alias("wording")
    sample = (
        with_text_results(annotated.select("text", "spans"), extract_candidates, fields)
        .select(
            F.xxhash64("text").alias("digest"),
            split_key,
            "spans",
            F.inline("candidates"),
        )
        .select(
            F.xxhash64("digest", "span").alias("lot"),
            "span.kind",
            "features",
            F.exists("spans", matches_candidate).alias("label"),
            (F.pmod("wording", F.lit(4)) == 0).alias("is_held"),
        )
        .fillna(False)
        .orderBy("lot")
        .limit(max_candidates)
        .toArrow()
    )
    labels, holdout, kinds = (
        sample[name].to_numpy() for name in ("label", "is_held", "kind")
    )
    if len(set(zip(labels, holdout))) < 4:
        raise ValueError(
            "Training needs more texts with both true and false candidates."
        )
    vectors = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    trees = BoostedTrees.fit(vectors[~holdout], labels[~holdout]).calibrated(
        vectors[holdout], labels[holdout]
    )
    scores, labels, kinds = (
        trees.probabilities(vectors[holdout]),
        labels[holdout],
        kinds[holdout],
    )
    thresholds = dict.fromkeys(
        PII_TYPES, _select_threshold(scores, labels, min_precision)
    ) | {
        kind: _select_threshold(
            scores[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in set(kinds[labels])
    }
    return PiiModel(trees, thresholds)


def with_pii_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the result of ``PiiModel.find`` on each full text.

    Null and empty texts have no spans, and runtime is linear in text length. All rows are
    preserved, including duplicates, so empty input returns no rows.
    """
    fields = (
        "spans array<struct<kind: string, start: bigint, end: bigint,"
        " probability: double, is_certain: boolean>>"
    )
    return with_text_results(docs, lambda texts: zip(map(model.find, texts)), fields)


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, merging overlapping spans.

    ``n_chars``, if present, is updated to match the redacted text. Rows without PII, including
    those with null text, are unchanged. Duplicate rows are preserved.
    """

    def redact_texts(texts: Iterator[str]) -> Iterator[tuple]:
        for text in texts:
            spans = model.find(text)
            yield (_mask_spans(text, spans) if spans else None,)

    packed_docs = docs.select(F.struct("*").alias("document"), "text")
    return unpack_with_text(
        with_text_results(packed_docs, redact_texts, "masked string"), F.col("masked")
    )


def _mask_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50).tolist():
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return threshold
    return np.inf
