"""Binary classification metrics for predicted probabilities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROBABILITY_BINS = 10_000


@dataclass(frozen=True)
class ClassificationMetrics:
    """Metrics computed over the labelled rows. Undefined metrics are ``None``."""

    outcomes: int
    accuracy: float | None
    area_under_roc: float | None


def compute_metrics(
    scored: DataFrame, label: Column, probability: Column
) -> ClassificationMetrics:
    """Compute accuracy and ROC AUC from a fine probability histogram, avoiding a global sort."""
    histogram = (
        scored.filter(label.isNotNull())
        .groupBy(F.floor(probability * _PROBABILITY_BINS))
        .agg(F.count_if(label), F.count_if(~label))
        .collect()
    )
    positives = negatives = correct = 0
    concordant_pairs = 0.0
    for bin_index, bin_positives, bin_negatives in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        correct += (
            bin_positives if bin_index >= _PROBABILITY_BINS / 2 else bin_negatives
        )
        positives += bin_positives
        negatives += bin_negatives
    total = positives + negatives
    return ClassificationMetrics(
        total,
        accuracy=correct / total if total else None,
        area_under_roc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    )
