"""Daily bullish and bearish message counts, and the sentiment indexes derived from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.defaults import LONG_WINDOW, SHORT_WINDOW
from tickertone.functions.sentiment import (
    STANCES,
    rolling_counts,
    rolling_index,
    sentiment_index,
    stance_counts,
)
from tickertone.functions.times import OPEN_HOUR, SECONDS_PER_DAY, epoch_seconds
from tickertone.operators.messages import extract_opinions
from tickertone.operators.rows import explode_variants

DAY_KEY = ["ticker", "trading_day"]
PERIOD_KINDS = ("week", "month", "year")

# Decay is computed in epochs of this many half-lives to stay well within the range of a double.
_EPOCH_HALF_LIVES = 512


def trading_day_window() -> WindowSpec:
    """Return a per-ticker window ordered by trading day. The date range bounds partition size."""
    return Window.partitionBy("ticker").orderBy("trading_day")


def build_smoothed_indexes(day_window: WindowSpec) -> dict[str, Column]:
    """Build the short and long rolling indexes, keyed by the column names used in all reports."""
    return {
        f"sentiment_{days}ma": rolling_index(days, day_window)
        for days in (SHORT_WINDOW, LONG_WINDOW)
    }


def compute_daily_counts(messages: DataFrame) -> DataFrame:
    """Count bullish and bearish messages per ticker and trading day, omitting days with neither."""
    return extract_opinions(messages).groupBy(*DAY_KEY).agg(*stance_counts())


def compute_watermarked_counts(messages: DataFrame, max_delay_days: int) -> DataFrame:
    """Compute streaming daily counts in event-time windows, with a watermark to evict old state.

    A message is dropped as late if its day ended ``max_delay_days`` before the latest message of
    earlier batches. A single future-dated message therefore advances the watermark and closes all
    windows behind it.
    """
    # Windows are UTC-aligned, so treating wall-clock time as UTC ignores the session time zone.
    event_time = F.timestamp_seconds(epoch_seconds(F.col("message_time")))
    unix_day = F.floor(F.unix_seconds("window.start") / SECONDS_PER_DAY).cast("int")
    return (
        extract_opinions(messages)
        .withColumn("instant", event_time)
        .withWatermark("instant", f"{max_delay_days} days")
        .groupBy("ticker", F.window("instant", "1 day", startTime=f"{OPEN_HOUR} hours"))
        .agg(*stance_counts())
        .select(
            "ticker", F.date_from_unix_date(unix_day).alias("trading_day"), *STANCES
        )
    )


def compute_calendar_day_counts(messages: DataFrame) -> DataFrame:
    """Count bullish and bearish messages per ticker and calendar day (midnight to midnight)."""
    calendar_day = F.col("message_time").cast("date").alias("calendar_day")
    return (
        extract_opinions(messages).groupBy("ticker", calendar_day).agg(*stance_counts())
    )


def with_sentiment_index(counts: DataFrame) -> DataFrame:
    """Add a ``sentiment`` column computed from the ``bullish`` and ``bearish`` counts."""
    return counts.withColumn("sentiment", sentiment_index())


def compute_rolling_sentiment(
    counts: DataFrame, window_sizes: Iterable[int]
) -> DataFrame:
    """Compute rolling counts and sentiment, with one row per ticker, day and window size.

    Window sizes are measured in days present in ``counts``, not calendar days.
    """
    variants = (
        {
            "window_days": F.lit(days),
            **dict(zip(STANCES, rolling_counts(days, trading_day_window()))),
        }
        for days in window_sizes
    )
    return with_sentiment_index(explode_variants(counts, DAY_KEY, variants))


def unpivot_counts(counts: DataFrame) -> DataFrame:
    """Unpivot daily counts to one row per stance with its share of the day, keeping zero counts."""
    total = F.col("bullish") + F.col("bearish")
    variants = (
        {
            "stance": F.lit(stance),
            "messages": F.col(stance),
            "day_share": F.col(stance) / total,
        }
        for stance in STANCES
    )
    return explode_variants(counts, DAY_KEY, variants)


def compute_decayed_sentiment(counts: DataFrame, half_life_days: float) -> DataFrame:
    """Compute exponentially decayed counts and sentiment over each ticker's full history.

    Scaling counts up by their distance from a fixed origin turns decay into a running sum. The
    origin resets every epoch to prevent overflow, and each epoch carries over the previous epoch's
    total. Older messages have a weight below 2**-512 and are ignored.
    """
    half_lives = F.unix_date("trading_day") / half_life_days
    epoch_start = F.col("epoch") * (_EPOCH_HALF_LIVES * half_life_days)
    scale = F.pow(2.0, (F.unix_date("trading_day") - epoch_start) / half_life_days)
    previous_epoch_window = (
        Window.partitionBy("ticker").orderBy("epoch").rangeBetween(-1, -1)
    )
    running_window = Window.partitionBy("ticker", "epoch").orderBy("trading_day")

    def compute_weight(stance: str) -> Column:
        scaled_sum = F.sum(F.col(stance) * scale)
        carryover = (
            F.zeroifnull(scaled_sum.over(previous_epoch_window))
            * 0.5**_EPOCH_HALF_LIVES
        )
        return ((carryover + scaled_sum.over(running_window)) / scale).alias(
            f"{stance}_weight"
        )

    return (
        counts.withColumn("epoch", F.floor(half_lives / _EPOCH_HALF_LIVES))
        .repartition("ticker")
        .select(*DAY_KEY, *map(compute_weight, STANCES))
        .withColumn("sentiment", sentiment_index("bullish_weight", "bearish_weight"))
    )


def aggregate_by_period(messages: DataFrame) -> DataFrame:
    """Aggregate each ticker's counts, sentiment, distinct days and authors by week, month and year."""
    period_key = ["ticker", "period_kind", "period_start"]
    opinions_by_period = explode_variants(
        extract_opinions(messages).withColumn("author", F.lower("author")),
        ["ticker", "trading_day", "author", "stance"],
        (
            {"period_kind": F.lit(kind), "period_start": F.trunc("trading_day", kind)}
            for kind in PERIOD_KINDS
        ),
    )
    grouped_counts = opinions_by_period.groupingSets(
        [[*period_key, "trading_day"], [*period_key, "author"]],
        *period_key,
        "trading_day",
        "author",
    ).agg(*stance_counts())
    is_day_row = F.col("trading_day").isNotNull()
    totals = grouped_counts.groupBy(*period_key).agg(
        *(F.sum(F.when(is_day_row, F.col(stance))).alias(stance) for stance in STANCES),
        F.count("trading_day").alias("counted_days"),
        F.count("author").alias("authors"),
    )
    return with_sentiment_index(totals).select(
        *period_key, *STANCES, "sentiment", "counted_days", "authors"
    )


def compute_market_sentiment(messages: DataFrame) -> DataFrame:
    """Compute daily market-wide sentiment and the number of net bullish and net bearish tickers.

    A message stored under several tickers counts for each of them, but is deduplicated by id for
    the market totals.
    """
    grouped_counts = (
        extract_opinions(messages)
        .groupingSets(
            [["trading_day", "ticker"], ["trading_day", "id"]],
            "trading_day",
            "ticker",
            "id",
        )
        .agg(*stance_counts())
    )
    is_ticker_row = F.col("ticker").isNotNull()
    net_bullish = F.col("bullish") - F.col("bearish")
    daily_totals = grouped_counts.groupBy("trading_day").agg(
        *(
            F.count_if(~is_ticker_row & (F.col(stance) > 0)).alias(stance)
            for stance in STANCES
        ),
        F.count("ticker").alias("tickers"),
        F.count_if(is_ticker_row & (net_bullish > 0)).alias("tickers_bullish"),
        F.count_if(is_ticker_row & (net_bullish < 0)).alias("tickers_bearish"),
    )
    return with_sentiment_index(daily_totals).select(
        "trading_day",
        *STANCES,
        "sentiment",
        "tickers",
        "tickers_bullish",
        "tickers_bearish",
    )


def rank_trending_tickers(counts: DataFrame, top: int) -> DataFrame:
    """Return each day's ``top`` tickers by message count, with their rank on the previous date.

    This avoids a full sort of each day's tickers: Spark applies the top-N limit before the shuffle,
    and the previous rank is computed by counting the tickers that ranked at least as high.
    """
    # The join would infer this filter on only one side, preventing reuse of the shared subplan.
    daily_counts = counts.filter(F.col("trading_day").isNotNull())
    daily_counts = daily_counts.withColumn(
        "messages", F.col("bullish") + F.col("bearish")
    )
    previous_date = F.date_sub("trading_day", 1)
    has_previous_day = F.lag("trading_day").over(trading_day_window()) == previous_date
    rank_window = Window.partitionBy("trading_day").orderBy(
        F.desc("messages"), "ticker"
    )
    top_tickers = (
        daily_counts.withColumn(
            "earlier",
            F.when(has_previous_day, F.lag("messages").over(trading_day_window())),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top)
    )
    comparison_counts = daily_counts.select(
        F.col("trading_day").alias("rival_day"),
        F.col("ticker").alias("rival"),
        F.col("messages").alias("rival_messages"),
    )
    ranks_at_or_above = (F.col("rival_messages") > F.col("earlier")) | (
        (F.col("rival_messages") == F.col("earlier"))
        & (F.col("rival") <= F.col("ticker"))
    )
    return (
        with_sentiment_index(top_tickers)
        .join(
            comparison_counts,
            (F.col("rival_day") == previous_date) & ranks_at_or_above,
            "left",
        )
        .groupBy("trading_day", "rank_no", "ticker", "messages", "sentiment")
        .agg(F.nullifzero(F.count("rival")).cast("int").alias("previous_rank"))
    )
