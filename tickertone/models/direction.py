"""Logistic regression forecast of whether a ticker will rise over its next seven bars."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.defaults import GROWTH_BARS
from tickertone.functions.numbers import relative_change
from tickertone.functions.sentiment import STANCES, bull_ratio
from tickertone.operators.bars import BAR_KEY, bar_date_window, forward_return
from tickertone.operators.panel import join_bars_with_daily, has_side
from tickertone.sources.scratch import materialize

# Feature lookback windows, in calendar days for sentiment and in bars for momentum.
SENTIMENT_SPANS = (1, 3, 7, 28)
MOMENTUM_SPANS = (1, 5, 20)

# Scale of the tanh applied to price changes, so that one bad bar cannot dominate the fit.
_MOMENTUM_SCALE = 0.25
_RIDGE_PENALTY = 0.05

# Partial sums merge in nondeterministic order. Rounding the weights removes the floating-point noise.
_WEIGHT_DIGITS = 6

FEATURES = (
    *(f"sentiment_{days}d" for days in SENTIMENT_SPANS),
    *(f"momentum_{bars}" for bars in MOMENTUM_SPANS),
)


@dataclass(frozen=True)
class DirectionModel:
    """The intercept and feature weights of a fitted logistic regression."""

    intercept: float
    weights: Mapping[str, float]

    def p_up(self) -> Column:
        """Return the probability of a price rise, computed from the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def build_examples(bars: DataFrame, counts: DataFrame) -> DataFrame:
    """Build each bar's features, ``went_up`` label and label availability date ``known_on``.

    Features use no data later than the bar's own trading day, which ends before the next open.
    """
    date_window = Window.partitionBy("ticker").orderBy(F.unix_date("panel_date"))

    def rolling_sentiment(days: int) -> Column:
        window = date_window.rangeBetween(1 - days, 0)
        return F.ln(
            bull_ratio(
                *(F.zeroifnull(F.sum(stance).over(window)) for stance in STANCES)
            )
        )

    def momentum(lag: int) -> Column:
        lagged_close = F.lag("close_price", lag).over(bar_date_window())
        change = F.zeroifnull(relative_change(lagged_close, F.col("close_price")))
        return F.tanh(change / _MOMENTUM_SCALE)

    return (
        join_bars_with_daily(bars, counts)
        .withColumns(
            {f"sentiment_{days}d": rolling_sentiment(days) for days in SENTIMENT_SPANS}
        )
        .filter(has_side("bar_date"))
        .withColumns({f"momentum_{lag}": momentum(lag) for lag in MOMENTUM_SPANS})
        .select(
            *BAR_KEY,
            *FEATURES,
            (forward_return(GROWTH_BARS) > 0).alias("went_up"),
            F.lead("bar_date", GROWTH_BARS).over(bar_date_window()).alias("known_on"),
        )
    )


def fit(training: DataFrame) -> DirectionModel:
    """Fit a single model on the labelled examples of all tickers."""
    # One all-zero example per class keeps the fit defined on single-class or empty data.
    prior = training.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("went_up"),
        *(F.lit(0.0).alias(name) for name in FEATURES),
    )
    examples = training.select(*prior.columns).dropna(subset="went_up").union(prior)
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(
        examples.select(
            F.col("went_up").cast("double").alias("label"),
            array_to_vector(F.array(*FEATURES)).alias("features"),
        )
    )
    weights = (
        round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients.toArray()
    )
    return DirectionModel(
        round(model.intercept, _WEIGHT_DIGITS), dict(zip(FEATURES, weights))
    )


def forecast(bars: DataFrame, counts: DataFrame, start: date) -> DataFrame:
    """Train on labels known before ``start``, then score every bar on or after that date."""
    examples = materialize(build_examples(bars, counts))
    model = fit(examples.filter(F.col("known_on") < start))
    return examples.filter(F.col("bar_date") >= start).select(
        *BAR_KEY, "went_up", model.p_up().alias("p_up")
    )
