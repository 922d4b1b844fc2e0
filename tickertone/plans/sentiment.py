"""Queries that compute sentiment metrics from tagged messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.defaults import LONG_WINDOW, SHORT_WINDOW
from tickertone.operators import sentiment
from tickertone.sources.tables import Tables


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.compute_daily_counts(Tables(spark, data_dir).messages)


def calendar_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bullish and bearish messages per ticker and calendar day."""
    return sentiment.compute_calendar_day_counts(Tables(spark, data_dir).messages)


def sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and the log-ratio index per ticker and noon-to-noon trading day."""
    return sentiment.with_sentiment_index(_counts(spark, data_dir))


def sentiment_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling counts and sentiment over each ticker's last 1, 3 and 7 days with data."""
    return sentiment.compute_rolling_sentiment(
        _counts(spark, data_dir), (1, SHORT_WINDOW, LONG_WINDOW)
    )


def sentiment_decayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment with a three-day half-life to downweight inactive tickers' stale data."""
    return sentiment.compute_decayed_sentiment(
        _counts(spark, data_dir), half_life_days=3
    )


def class_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot daily counts to long format, one row per stance, for charting tools."""
    return sentiment.unpivot_counts(_counts(spark, data_dir))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's sentiment by week, month and year."""
    return sentiment.aggregate_by_period(Tables(spark, data_dir).messages)


def market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market-wide index, with counts of bullish and bearish tickers."""
    return sentiment.compute_market_sentiment(Tables(spark, data_dir).messages)


def trending_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discussed tickers per trading day, with their previous day's rank."""
    return sentiment.rank_trending_tickers(_counts(spark, data_dir), top=10)
