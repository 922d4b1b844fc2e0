"""Author metrics: audience size, stance changes, hit rates and author-adjusted sentiment."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.sentiment import (
    BULLISH,
    STANCES,
    sentiment_index,
    stance_counts,
)
from tickertone.functions.times import seconds_between
from tickertone.operators.messages import (
    extract_opinions,
    filter_authored,
    filter_valid_timestamps,
)
from tickertone.operators.ordering import BlockedOrder, with_id_block, get_id_block
from tickertone.sources.scratch import materialize

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_HLL_REGISTER_BITS = 14

# Tracking this many authors bounds each count's error to 0.4% of the ticker's total.
_MAX_TRACKED_AUTHORS = 750
_SKETCH_BLOCK_BITS = 32


def get_ticker_author_pairs(messages: DataFrame) -> DataFrame:
    """Return the distinct (ticker, author) pairs."""
    return filter_authored(messages).select("ticker", "author").distinct()


def one_vote_sentiment(messages: DataFrame) -> DataFrame:
    """Compute the daily index with one vote per author, using their latest stance that day."""
    return (
        filter_authored(extract_opinions(messages))
        .groupBy("ticker", "trading_day", "author")
        .agg(
            F.max_by(F.col("stance") == BULLISH, "id").alias("votes_bullish"),
            F.count("*").alias("messages"),
        )
        .groupBy("ticker", "trading_day")
        .agg(
            F.count_if("votes_bullish").alias("bullish"),
            F.count_if(~F.col("votes_bullish")).alias("bearish"),
            F.sum("messages").alias("messages"),
        )
        .select(
            "ticker",
            "trading_day",
            *STANCES,
            sentiment_index().alias("sentiment"),
            "messages",
        )
    )


def find_stance_changes(messages: DataFrame) -> DataFrame:
    """Find each author's stance changes per ticker, with the previous run's length and duration."""
    stances = filter_authored(extract_opinions(messages)).select(
        "ticker", "author", "id", "stance", "message_time"
    )
    held_seconds = seconds_between(
        F.col("message_time"), F.col("next_run.message_time")
    )
    return (
        BlockedOrder.by_id("ticker", "author")
        .runs(with_id_block(stances, messages), "stance")
        .filter(F.col("next_run").isNotNull())
        .select(
            "ticker",
            "next_run.id",
            "author",
            "next_run.stance",
            F.col("run_length").alias("held_messages"),
            held_seconds.alias("held_seconds"),
        )
    )


def _count_daily_calls(messages: DataFrame) -> DataFrame:
    """Count calls by stance per ticker, trading day and lowercased author, keeping null authors."""
    author = F.lower("author").alias("author")
    return (
        extract_opinions(messages)
        .groupBy("ticker", "trading_day", author)
        .agg(*stance_counts())
    )


def compute_hit_rates(messages: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute the hit rate and mean return of trading on each author's calls."""
    bullish = F.col("bullish")
    bearish = F.col("bearish")
    trade_return = F.col("growth")
    calls = F.sum(bullish + bearish)
    hits = F.sum(
        F.when(trade_return > 0, bullish).when(trade_return < 0, bearish).otherwise(0)
    )
    return (
        _count_daily_calls(messages.filter(F.col("author").isNotNull()))
        .join(trades.filter(trade_return.isNotNull()), ["ticker", "trading_day"])
        .groupBy("author")
        .agg(
            calls.alias("calls"),
            hits.alias("hits"),
            (hits / calls).alias("hit_rate"),
            (F.sum((bullish - bearish) * trade_return) / calls).alias("mean_gain"),
        )
    )


def skill_weighted_sentiment(messages: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute the daily index, weighting each message by its author's point-in-time hit rate.

    The weight is twice the smoothed hit rate: 1 with no history, approaching 2 for an author who is
    always right. Only calls settled before the trading day count, which avoids look-ahead bias.
    """
    calls = materialize(_count_daily_calls(messages))
    authored_calls = calls.filter(F.col("author").isNotNull())
    bullish = F.col("bullish")
    bearish = F.col("bearish")
    entry_price = F.col("entry_price")
    exit_price = F.col("exit_price")
    settled_calls = authored_calls.join(
        trades.filter((entry_price > 0) & exit_price.isNotNull()),
        ["ticker", "trading_day"],
    ).select(
        "author",
        F.col("exit_date").alias("trading_day"),
        (bullish + bearish).alias("settled"),
        F.when(exit_price > entry_price, bullish)
        .when(exit_price < entry_price, bearish)
        .alias("hits"),
    )

    # With one row per author and day, the date range bounds this window even for prolific authors.
    history_window = (
        Window.partitionBy("author")
        .orderBy("trading_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_hits, prior_calls = (
        F.zeroifnull(F.sum(F.sum(name)).over(history_window))
        for name in ("hits", "settled")
    )
    weights = (
        authored_calls.select("author", "trading_day")
        .unionByName(settled_calls, allowMissingColumns=True)
        .groupBy("author", "trading_day")
        .agg((2 * (1 + prior_hits) / (2 + prior_calls)).alias("weight"))
    )
    weight = F.coalesce("weight", F.lit(1.0))
    return (
        calls.join(weights, ["author", "trading_day"], "left")
        .groupBy("ticker", "trading_day")
        .agg(
            *(
                F.sum(F.col(stance) * weight).alias(f"{stance}_weight")
                for stance in STANCES
            )
        )
        .withColumn("sentiment", sentiment_index("bullish_weight", "bearish_weight"))
    )


def estimate_distinct_authors(messages: DataFrame) -> DataFrame:
    """Estimate distinct authors per ticker and month, merging sketches for the ``all`` period."""
    month = F.trunc(F.col("message_time").cast("date"), "month").alias("month")
    month_label = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    # HLL sketches ignore empty strings, so hash the author names first.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), _HLL_REGISTER_BITS)
    return (
        filter_valid_timestamps(filter_authored(messages))
        .groupBy("ticker", month)
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
        .withColumn("period", F.explode(F.array(month_label, F.lit("all"))))
        .groupBy("ticker", "period")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
        )
    )


def find_frequent_authors(
    messages: DataFrame, share: float, messages_above: int
) -> DataFrame:
    """Find authors estimated to write at least ``share`` of a high-volume ticker's messages.

    Messages without an author are excluded. Only frequent-items sketches are shuffled, regardless
    of author cardinality. They are merged per id block first, so no single task receives all the
    sketches for a hot ticker.
    """
    sketch = F.expr(f"approx_top_k_accumulate(author, {_MAX_TRACKED_AUTHORS})")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_AUTHORS})"
    top_authors = F.expr(
        f"approx_top_k_estimate({merged_sketch_sql}, {math.ceil(1 / share) + 1})"
    )
    return (
        filter_authored(messages)
        .groupBy("ticker", get_id_block(F.col("id"), _SKETCH_BLOCK_BITS))
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
        .groupBy("ticker")
        .agg(F.sum("messages").alias("ticker_total"), top_authors.alias("leaders"))
        .filter(F.col("ticker_total") > messages_above)
        .select(
            "ticker", F.inline("leaders").alias("author", "messages"), "ticker_total"
        )
        .filter(F.col("messages") >= share * F.col("ticker_total"))
    )
