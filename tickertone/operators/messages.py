"""Parse, filter and look up stored messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.sentiment import stance_of
from tickertone.functions.text import cashtags
from tickertone.functions.times import is_pre_trade, parse_created_at, trading_day
from tickertone.joins import make_ticker_filter
from tickertone.operators.ordering import with_rank
from tickertone.operators.rows import with_costly, with_non_null_column


def sentiment_class() -> Column:
    """Return the author's raw sentiment tag, or null for an untagged message."""
    return F.col("sentiment.class").alias("sentiment_class")


def filter_tagged(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null sentiment tag, regardless of its value."""
    return messages.filter(sentiment_class().isNotNull())


def with_stance(messages: DataFrame) -> DataFrame:
    """Add ``stance``, null unless the tag is bullish or bearish."""
    return messages.withColumn("stance", stance_of(sentiment_class()))


def filter_valid_timestamps(messages: DataFrame) -> DataFrame:
    """Parse ``created_at`` into ``message_time`` and drop messages that fail to parse."""
    return with_non_null_column(
        messages, "message_time", parse_created_at(F.col("created_at"))
    )


def extract_opinions(messages: DataFrame) -> DataFrame:
    """Keep bullish or bearish messages with a valid timestamp; add stance, time and trading day."""
    opinions = with_stance(messages).filter(F.col("stance").isNotNull())
    return filter_valid_timestamps(opinions).withColumn(
        "trading_day", trading_day(F.col("message_time"))
    )


def filter_authored(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null author and lower-case it, since names are case-insensitive."""
    return messages.filter(F.col("author").isNotNull()).withColumn(
        "author", F.lower("author")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add all derived columns. Time-based columns are null if ``created_at`` fails to parse."""
    message_time = F.col("message_time")
    return with_costly(
        with_stance(messages), "message_time", parse_created_at(F.col("created_at"))
    ).withColumns(
        {
            "pre_trade": is_pre_trade(message_time),
            "trading_day": trading_day(message_time),
            "tagged": sentiment_class().isNotNull(),
        }
    )


def filter_by_tickers(messages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the messages for the given tickers."""
    return messages.transform(make_ticker_filter(tickers)).select(
        "ticker", "id", "author", "created_at", sentiment_class(), "body"
    )


def filter_by_author(user_messages: DataFrame, author: str) -> DataFrame:
    """Return a followed user's messages, including duplicates. ``author`` is case-insensitive."""
    return user_messages.filter(F.col("author") == F.lower(F.lit(author))).select(
        "id", "created_at", sentiment_class(), "body"
    )


def explode_cashtags(user_messages: DataFrame) -> DataFrame:
    """Explode tagged messages by the cashtags in their body, one row per ``ticker`` and id.

    Deduplication keeps the entire first row ordered by author, raw ``created_at``, sentiment and
    body, with nulls last.
    """
    fields = ("author", "created_at", "sentiment", "body")
    sort_key = F.struct(
        *(part for name in fields for part in (F.isnull(name), F.col(name)))
    )
    return (
        filter_tagged(user_messages)
        .filter(F.col("id").isNotNull())
        .withColumn("ticker", F.explode(cashtags(F.col("body"))))
        .groupBy("ticker", "id")
        .agg(F.min(sort_key).alias("first"))
        .select("ticker", "id", *(f"first.{name}" for name in fields))
    )


def get_latest_messages(messages: DataFrame, count: int) -> DataFrame:
    """Return each ticker's top ``count`` messages by id. Spark applies the limit pre-shuffle."""
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("id"))
    return messages.select(
        "ticker",
        F.row_number().over(newest_first).alias("rank_no"),
        "id",
        "created_at",
        sentiment_class(),
        "body",
    ).filter(F.col("rank_no") <= count)


def rank_by_date_string(messages: DataFrame) -> DataFrame:
    """Rank each ticker's messages by descending ``created_at`` string (not chronologically)."""
    return with_rank(
        messages.select("ticker", "id", "created_at"),
        order=[F.desc_nulls_last("created_at"), F.desc("id")],
        keys=["ticker"],
    )
