"""Tune each ticker's smoothing span and return horizon, and evaluate them out of sample."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import correlation
from tickertone.functions.sentiment import rolling_index
from tickertone.operators.bars import BAR_KEY, bar_date_window, forward_return
from tickertone.operators.panel import join_bars_with_daily, along, has_side

MIN_TRAINING_PAIRS = 30
TIE_TOLERANCE = 1e-9

_SELECTION_KEY = ["ticker", "window_days", "horizon"]


def build_candidate_series(
    bars: DataFrame,
    daily_counts: DataFrame,
    spans: Sequence[int],
    horizons: Sequence[int],
) -> DataFrame:
    """Build two map columns per bar: ``sentiment`` by span and ``outcome`` by horizon."""
    if min([*spans, *horizons], default=0) < 1 or not (spans and horizons):
        raise ValueError("Tuning needs spans and horizons of at least 1.")
    spans, horizons = sorted(set(spans)), sorted(set(horizons))
    rolling_indexes = (rolling_index(span, along("trading_day")) for span in spans)
    outcomes = (
        F.struct(
            forward_return(horizon).alias("growth"),
            F.lead("bar_date", horizon).over(bar_date_window()).alias("known_on"),
        )
        for horizon in horizons
    )
    return (
        join_bars_with_daily(bars, daily_counts)
        .withColumn(
            "sentiment", F.map_from_arrays(F.lit(spans), F.array(*rolling_indexes))
        )
        .filter(has_side("bar_date"))
        .withColumn("outcome", F.map_from_arrays(F.lit(horizons), F.array(*outcomes)))
        .select(*BAR_KEY, "sentiment", "outcome")
    )


def select_best_params(series: DataFrame, split_date: date) -> DataFrame:
    """Select the span and horizon with the highest training correlation for each ticker.

    Ties are broken by shortest span, then shortest horizon. The training set only includes returns
    known before ``split_date``. The test set contains the bars on or after that date.
    """
    is_training = F.col("result.known_on") < F.lit(split_date)
    is_test = F.col("bar_date") >= F.lit(split_date)
    metrics = (
        F.max(F.when(F.col("is_test") == (period == "test"), F.col(metric))).alias(
            f"{period}_{metric}"
        )
        for period in ("train", "test")
        for metric in ("pairs", "correlation")
    )
    ticker_window = Window.partitionBy("ticker")
    gap_to_best = F.max("train_correlation").over(ticker_window) - F.col(
        "train_correlation"
    )
    return (
        series.select(
            *BAR_KEY,
            "outcome",
            F.explode_outer("sentiment").alias("window_days", "index"),
        )
        .filter(F.col("index").isNotNull())
        .select("*", F.explode_outer("outcome").alias("horizon", "result"))
        .filter(F.col("result.growth").isNotNull() & (is_training | is_test))
        .groupBy(*_SELECTION_KEY, is_test.alias("is_test"))
        .agg(
            F.count("*").alias("pairs"),
            correlation("index", "result.growth").alias("correlation"),
        )
        .groupBy(*_SELECTION_KEY)
        .agg(*metrics)
        .filter(
            f"train_pairs >= {MIN_TRAINING_PAIRS} AND train_correlation IS NOT NULL"
        )
        .withColumn("is_beaten", gap_to_best > TIE_TOLERANCE)
        .withColumn(
            "place",
            F.row_number().over(ticker_window.orderBy("is_beaten", *_SELECTION_KEY)),
        )
        .filter(F.col("place") == 1)
        .drop("is_beaten", "place")
        .fillna(0, ["test_pairs"])
    )


def get_selected_series(series: DataFrame, best_params: DataFrame) -> DataFrame:
    """Return each bar's forward return and smoothed sentiment for its ticker's tuned parameters."""
    return series.join(best_params.select(*_SELECTION_KEY), "ticker").select(
        *BAR_KEY,
        F.col("outcome")[F.col("horizon")]["growth"].alias("growth"),
        F.col("sentiment")[F.col("window_days")].alias("sentiment"),
    )
