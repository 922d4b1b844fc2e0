"""Queries about message authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.defaults import GROWTH_BARS, LARGE_TICKER_MESSAGES
from tickertone.operators import authors, bars
from tickertone.sources.tables import Tables


def _load_messages_and_trades(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.messages, bars.simulate_trades(
        bars.get_latest_bars(tables.downloads), GROWTH_BARS
    )


def one_vote_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment with one vote per author, so frequent posters cannot dominate it."""
    return authors.one_vote_sentiment(Tables(spark, data_dir).messages)


def author_stance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages where an author changes stance, with the duration of the previous stance."""
    return authors.find_stance_changes(Tables(spark, data_dir).messages)


def author_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each author's stance matched the direction of the next seven bars."""
    return authors.compute_hit_rates(*_load_messages_and_trades(spark, data_dir))


def skill_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment weighted by each author's point-in-time track record."""
    return authors.skill_weighted_sentiment(*_load_messages_and_trades(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's distinct author count, per month and overall."""
    return authors.estimate_distinct_authors(Tables(spark, data_dir).messages)


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter authors who can skew a ticker's sentiment index.

    Includes every author with at least 5% of the ticker's messages and none with less than 4%.
    """
    messages = Tables(spark, data_dir).messages
    return authors.find_frequent_authors(
        messages, share=0.045, messages_above=LARGE_TICKER_MESSAGES
    )
