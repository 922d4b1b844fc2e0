"""Queries that train a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.defaults import LARGE_TICKER_MESSAGES
from tickertone.jobs import predictions
from tickertone.models import segments, topics, wording
from tickertone.sources.scratch import new_scratch_path
from tickertone.sources.tables import Tables


def growth_direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price rise for each bar from 2017 on, training on earlier data."""
    tables = Tables(spark, data_dir)
    return predictions.forecast_direction(
        spark, tables.path("ticker_messages"), tables.path("price_bars")
    )


def untagged_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on tagged messages to predict the stance of untagged ones, which the index excludes."""
    return predictions.score_untagged(
        spark, Tables(spark, data_dir).path("ticker_messages")
    )


def sentiment_with_untagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment including untagged messages, imputing their stance from the text."""
    return wording.impute_sentiment(Tables(spark, data_dir).messages)


def ticker_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into four segments by hourly activity to show where a noon cutoff fits."""
    profiles = segments.build_hourly_profiles(
        Tables(spark, data_dir).messages, LARGE_TICKER_MESSAGES
    )
    return segments.cluster_profiles(profiles, segments=4)


def message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-topic model and return each ticker's topic mix and per-topic sentiment."""
    return topics.compute_topic_mix(Tables(spark, data_dir).messages, topics=8)


def span_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each ticker's smoothing span and return horizon, then evaluate them out of sample."""
    tables = Tables(spark, data_dir)
    input_paths = tables.path("ticker_messages"), tables.path("price_bars")
    return predictions.tune_spans(
        spark, *input_paths, new_scratch_path(spark, "tuning")
    )
