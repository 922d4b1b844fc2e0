"""Column expressions for stance labels and the sentiment index."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

BULLISH = "bullish"
BEARISH = "bearish"
STANCES = (BULLISH, BEARISH)


def stance_of(sentiment_class: Column) -> Column:
    """Normalize a tag to ``bullish`` or ``bearish``, ignoring case; null for any other tag."""
    normalized = F.lower(sentiment_class)
    return F.when(normalized.isin(*STANCES), normalized)


def stance_counts() -> list[Column]:
    """Return aggregates that count ``bullish`` and ``bearish`` values in the ``stance`` column."""
    return [F.count_if(F.col("stance") == stance).alias(stance) for stance in STANCES]


def stance_sums() -> list[Column]:
    """Return aggregates that sum the ``bullish`` and ``bearish`` counts."""
    return [F.sum(stance).alias(stance) for stance in STANCES]


def bull_ratio(bullish: Column, bearish: Column) -> Column:
    """Return the bullish/bearish ratio, with add-one smoothing to stay finite on zero counts."""
    return (1 + bullish) / (1 + bearish)


def sentiment_index(bullish_col: str = BULLISH, bearish_col: str = BEARISH) -> Column:
    """Return the log bull ratio of two count columns; zero when the counts are equal."""
    return F.ln(bull_ratio(F.col(bullish_col), F.col(bearish_col)))


def rolling_counts(days: int, window_spec: WindowSpec) -> list[Column]:
    """Sum each stance count over the last ``days`` rows; null until the window is full."""
    is_full_window = F.row_number().over(window_spec) >= days
    frame = window_spec.rowsBetween(1 - days, 0)
    return [F.when(is_full_window, F.sum(stance).over(frame)) for stance in STANCES]


def rolling_index(days: int, window_spec: WindowSpec) -> Column:
    """Compute the sentiment index from rolling counts, giving high-volume days more weight."""
    return F.ln(bull_ratio(*rolling_counts(days, window_spec)))
