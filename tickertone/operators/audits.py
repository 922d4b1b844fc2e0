"""Data quality checks for the message stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import cashtags
from tickertone.joins import prepare_for_skew_join, make_ticker_filter
from tickertone.operators.messages import parse_messages, sentiment_class
from tickertone.operators.ordering import BlockedOrder, with_id_block


def audit_message_quality(messages: DataFrame) -> DataFrame:
    """Count each ticker's messages as usable by the index or by their first exclusion reason."""
    has_timestamp = F.col("readable")
    is_tagged = F.col("tagged")
    has_stance = F.col("sided")
    flags = parse_messages(messages).select(
        "ticker",
        "id",
        "message_time",
        is_tagged,
        F.col("message_time").isNotNull().alias("readable"),
        F.col("stance").isNotNull().alias("sided"),
        F.col("author").isNull().alias("unsigned"),
    )
    return (
        BlockedOrder.by_id("ticker", "readable")
        .with_previous(with_id_block(flags, messages, "ticker"), "message_time")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~has_timestamp).alias("unreadable"),
            F.count_if(has_timestamp & ~is_tagged).alias("untagged"),
            F.count_if(has_timestamp & is_tagged & ~has_stance).alias("other_class"),
            F.count_if(has_timestamp & has_stance).alias("usable"),
            F.count_if("unsigned").alias("no_author"),
            F.count_if(F.col("message_time") < F.col("previous_message_time")).alias(
                "out_of_order"
            ),
        )
    )


def reconcile_user_messages(user_messages: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile followed users' messages against the ticker store as missing, match or conflict."""
    user_records = (
        user_messages.filter(F.col("id").isNotNull())
        .groupBy("author", "id")
        .agg(F.count("*").alias("copies"), _unanimous_tag().alias("user_tag"))
    )
    ticker_records = (
        messages.join(
            prepare_for_skew_join(user_messages.select("id").distinct()),
            "id",
            "left_semi",
        )
        .groupBy("id")
        .agg(F.count("*").alias("tickers"), _unanimous_tag().alias("ticker_tag"))
    )
    status = (
        F.when(F.col("tickers").isNull(), "missing")
        .when(F.col("user_tag") == F.col("ticker_tag"), "match")
        .otherwise("conflict")
    )
    return user_records.join(
        prepare_for_skew_join(ticker_records), "id", "left"
    ).select(
        "author",
        "id",
        "copies",
        F.zeroifnull("tickers").alias("tickers"),
        status.alias("status"),
    )


def _unanimous_tag() -> Column:
    """Aggregate to the tag shared by all rows, or null on conflict. Untagged counts as a value."""
    tag = F.coalesce(
        F.concat(F.lit("tag:"), F.lower(sentiment_class())), F.lit("untagged")
    )
    return F.when(F.min(tag) == F.max(tag), F.min(tag))


def compute_cross_post_coverage(messages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute the share of each ticker's cross-posts that are present in its own collection.

    Cross-posts mention the ticker but are stored under another one. They are an independent sample
    of its feed, so the missing share reveals ingestion losses too small to show up as a gap.
    """
    cross_posts = (
        messages.select(
            "ticker", "id", F.explode(cashtags(F.col("body"))).alias("named")
        )
        .filter(F.col("named") != F.col("ticker"))
        .select(F.col("named").alias("ticker"), "id")
        .transform(make_ticker_filter(tickers))
        .distinct()
    )
    stored = messages.select("ticker", "id", F.lit(True).alias("is_held"))
    missing_id = F.when(F.col("is_held").isNull(), F.col("id"))
    return (
        cross_posts.join(stored, ["ticker", "id"], "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("cross_posts"),
            F.count(missing_id).alias("missing"),
            (F.count("is_held") / F.count("*")).alias("coverage"),
            F.max(missing_id).alias("newest_missing_id"),
        )
    )
