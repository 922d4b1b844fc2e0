"""Queries that analyse how sentiment and message activity relate to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.defaults import (
    GROWTH_BARS,
    LONG_WINDOW,
    SHORT_WINDOW,
    STUDY_END,
    STUDY_START,
)
from tickertone.models.granger import run_granger_tests
from tickertone.operators import activity, bars, panel, sentiment, studies
from tickertone.sources.tables import Tables


def _load_bars_and_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return bars.get_latest_bars(tables.downloads), sentiment.compute_daily_counts(
        tables.messages
    )


def sentiment_growth_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate smoothed sentiment with seven-bar forward growth per ticker in the study period."""
    prices, counts = _load_bars_and_counts(spark, data_dir)
    study_prices = bars.filter_date_range(prices, STUDY_START, STUDY_END)
    return studies.compute_growth_correlation(
        study_prices, counts, (1, SHORT_WINDOW, LONG_WINDOW)
    )


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sentiment with price changes at leads and lags of up to five bars."""
    return studies.compute_lead_lag_correlation(
        *_load_bars_and_counts(spark, data_dir), reach=5
    )


def sentiment_granger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ticker's sentiment Granger-causes its price changes."""
    return run_granger_tests(*_load_bars_and_counts(spark, data_dir))


def sentiment_quintile_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward growth by month and smoothed sentiment quintile."""
    return studies.compute_quintile_growth(
        panel.price_history(*_load_bars_and_counts(spark, data_dir))
    )


def growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per ticker of seven-bar growth on both smoothed sentiment series."""
    history = panel.price_history(*_load_bars_and_counts(spark, data_dir))
    return studies.growth_regression(history, min_observations=30)


def sentiment_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of three-day and seven-day sentiment, with the subsequent price growth."""
    prices, counts = _load_bars_and_counts(spark, data_dir)
    return studies.find_crossovers(counts, bars.simulate_trades(prices, GROWTH_BARS))


def sentiment_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest smoothed sentiment across all tickers and report daily and compounded returns."""
    return studies.backtest_sentiment_signal(*_load_bars_and_counts(spark, data_dir))


def activity_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's daily message count with its trading volume."""
    tables = Tables(spark, data_dir)
    daily_counts = activity.count_messages_per_day(tables.messages)
    return studies.compute_volume_correlation(
        bars.get_latest_bars(tables.downloads), daily_counts
    )


def spike_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price changes in the five bars before and after a spike in message volume."""
    tables = Tables(spark, data_dir)
    spikes = activity.detect_spikes(activity.count_messages_per_day(tables.messages))
    return studies.run_event_study(
        bars.get_latest_bars(tables.downloads), spikes, reach=5
    )
