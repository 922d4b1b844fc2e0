"""Jobs that train on data before a cutoff date, score the rest, and log evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.defaults import TUNING_CHOICES, TUNING_SPLIT_DATE
from tickertone.functions.sentiment import BULLISH
from tickertone.jobs.notices import log, warn_about_unknown
from tickertone.models import direction, quality, tuning, wording
from tickertone.operators.bars import get_latest_bars
from tickertone.operators.sentiment import compute_daily_counts
from tickertone.sources.exports import publish_export
from tickertone.sources.message_store import read_ticker_messages
from tickertone.sources.scratch import materialize
from tickertone.sources.tables import read_downloads, read_messages

FORECAST_START = date(2017, 1, 1)
TEXT_MODEL_TRAINING_CUTOFF = date(2017, 4, 1)


def forecast_direction(
    spark: SparkSession, messages: str, downloads: str, start: date = FORECAST_START
) -> DataFrame:
    """Return the probability of a seven-bar rise and the outcome for each bar from ``start``."""
    bars_df = get_latest_bars(read_downloads(spark, downloads))
    forecast_df = direction.forecast(
        bars_df, compute_daily_counts(read_messages(spark, messages)), start
    )
    metrics = quality.compute_metrics(forecast_df, F.col("went_up"), F.col("p_up"))
    log.info("Forecast from %s on: %s", start, metrics)
    return forecast_df


def score_untagged(
    spark: SparkSession, messages: str, train_before: date = TEXT_MODEL_TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each untagged or held-out tagged message is bullish."""
    scored_df = materialize(
        wording.score_unseen(read_messages(spark, messages), train_before)
    )
    metrics = quality.compute_metrics(
        scored_df, F.col("stance") == BULLISH, F.col("p_bullish")
    )
    log.info("Wording model on held-out messages: %s", metrics)
    return scored_df


def tune_spans(
    spark: SparkSession,
    messages: str,
    downloads: str,
    output: str,
    tickers: Sequence[str] | None = None,
    spans: Sequence[int] = TUNING_CHOICES,
    horizons: Sequence[int] = TUNING_CHOICES,
    split: date = TUNING_SPLIT_DATE,
) -> DataFrame:
    """Tune each ticker's smoothing span and growth horizon on data before ``split``.

    The selected parameters are evaluated on the remaining data. Their daily growth and sentiment
    series are written as Parquet to ``tuned_series``.
    """
    prices_df = read_downloads(spark, downloads, tickers)
    messages_df = read_ticker_messages(spark, messages, tickers)
    warn_about_unknown(tickers, messages_df.select("ticker"))
    daily_inputs = get_latest_bars(prices_df), compute_daily_counts(messages_df)
    series_df = materialize(
        tuning.build_candidate_series(*daily_inputs, spans, horizons)
    )
    best_params_df = materialize(tuning.select_best_params(series_df, split))
    publish_export(
        spark,
        output,
        "tuned_series",
        tuning.get_selected_series(series_df, best_params_df).write.parquet,
    )
    return best_params_df
