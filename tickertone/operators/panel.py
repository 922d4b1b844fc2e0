"""Join price bars with daily message metrics.

A panel has one row per ticker and date, and is partitioned by ticker. After that single shuffle,
smoothing, forward returns and as-of lookups all run as window functions with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.defaults import GROWTH_BARS, HISTORY_BREAK_THRESHOLD
from tickertone.functions.numbers import relative_change
from tickertone.functions.sentiment import (
    STANCES,
    sentiment_index,
    stance_counts,
    stance_sums,
)
from tickertone.functions.times import is_trading_hour, trading_day
from tickertone.operators import gaps
from tickertone.operators.bars import BAR_KEY, bar_date_window, forward_return
from tickertone.operators.messages import extract_opinions, with_stance
from tickertone.operators.sentiment import (
    DAY_KEY,
    trading_day_window,
    build_smoothed_indexes,
    with_sentiment_index,
)
from tickertone.sources.scratch import materialize


def join_bars_with_daily(
    bars: DataFrame, daily_metrics: DataFrame, date_col: str = "trading_day"
) -> DataFrame:
    """Full outer join bars with daily metrics. Both must be unique by ticker and date.

    ``panel_date`` is always set; ``bar_date`` and ``date_col`` are null where their side is absent.
    """
    unioned = bars.withColumn("panel_date", F.col("bar_date")).unionByName(
        daily_metrics.withColumn("panel_date", F.col(date_col)),
        allowMissingColumns=True,
    )
    value_cols = [
        name for name in unioned.columns if name not in ("ticker", "panel_date")
    ]
    return (
        unioned.repartition("ticker")
        .groupBy("ticker", "panel_date")
        .agg(*(F.max(name).alias(name) for name in value_cols))
    )


def has_side(side_col: str) -> Column:
    """Check whether a row has data from the join side that provides ``side_col``."""
    return F.col(side_col).isNotNull()


def along(date_col: str) -> WindowSpec:
    """Return a date-ordered window per ticker that keeps rows without ``date_col`` separate."""
    return Window.partitionBy("ticker", has_side(date_col)).orderBy("panel_date")


def preceding_dates_window() -> WindowSpec:
    """Return a window over all of a ticker's panel rows before the current row."""
    date_window = Window.partitionBy("ticker").orderBy("panel_date")
    return date_window.rowsBetween(Window.unboundedPreceding, -1)


def price_history(bars: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return each bar's seven-bar forward return and that day's smoothed sentiment.

    Smoothing covers every day with counts, so weekend messages contribute to Monday's value.
    """
    indexes = build_smoothed_indexes(along("trading_day"))
    return (
        join_bars_with_daily(bars, daily_counts)
        .withColumns(indexes)
        .filter(has_side("bar_date"))
        .select(*BAR_KEY, forward_return(GROWTH_BARS).alias("growth_7d"), *indexes)
    )


def compute_price_history_revisions(
    bars: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Recompute ``growth`` and ``smoothed`` from the bars and counts around the changed dates.

    Growth looks ahead and smoothing looks back, so a change affects growth only on or before its
    dates, and smoothing only on or after them. Each is null where it is unaffected.
    """
    indexes = (
        index.alias(name)
        for name, index in build_smoothed_indexes(trading_day_window()).items()
    )
    growth = bars.withColumn(
        "growth", F.struct(forward_return(GROWTH_BARS).alias("growth_7d"))
    )
    smoothed = daily_counts.withColumns(
        {"smoothed": F.struct(*indexes), "bar_date": F.col("trading_day")}
    )
    return (
        growth.filter("side <= 0")
        .select(*BAR_KEY, "growth")
        .join(
            smoothed.filter("side >= 0").select(*BAR_KEY, "smoothed"), BAR_KEY, "full"
        )
    )


def get_changed_rows(revisions: DataFrame, history: DataFrame) -> DataFrame:
    """Return the price history rows that the revisions insert or update."""
    value_cols = [name for name in history.columns if name not in BAR_KEY]

    def get_revised_value(name: str) -> Column:
        source = "growth" if name == "growth_7d" else "smoothed"
        return (
            F.when(has_side(source), F.col(source)[name])
            .otherwise(F.col("old")[name])
            .alias(name)
        )

    return (
        revisions.join(
            history.select(*BAR_KEY, F.struct(*value_cols).alias("old")),
            BAR_KEY,
            "left",
        )
        .filter(has_side("growth") | has_side("old"))
        .withColumn("new", F.struct(*map(get_revised_value, value_cols)))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(*BAR_KEY, "new.*")
    )


def filter_covered_bars(bars: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep the bars that fall within their ticker's usable message history."""
    return _filter_bars_in_windows(
        bars,
        gaps.find_usable_windows(gaps.fine_timeline(messages), HISTORY_BREAK_THRESHOLD),
    )


def _filter_bars_in_windows(bars: DataFrame, windows: DataFrame) -> DataFrame:
    return (
        bars.join(windows, "ticker")
        .filter(gaps.is_bar_in_window())
        .select(*bars.columns)
    )


def merge_prices_and_sentiment(bars: DataFrame, messages: DataFrame) -> DataFrame:
    """Full outer join the bars covered by usable message history with all daily sentiment.

    One aggregation of the messages by id block and day yields both the usable history and counts.
    """
    timeline = gaps.fine_timeline(with_stance(messages), "stance")
    day = trading_day(F.col("message_time")).alias("trading_day")
    partial_aggs = materialize(
        timeline.groupBy(*gaps.BLOCK_KEY, day).agg(*gaps.outline(), *stance_counts())
    )
    daily_counts = (
        partial_aggs.filter(F.greatest(*STANCES) > 0)
        .groupBy(*DAY_KEY)
        .agg(*stance_sums())
    )
    covered_bars = _filter_bars_in_windows(
        bars, gaps.find_usable_windows(timeline, HISTORY_BREAK_THRESHOLD, partial_aggs)
    )
    return with_sentiment_index(
        join_bars_with_daily(covered_bars, daily_counts)
    ).select(
        "ticker",
        F.col("panel_date").alias("merge_date"),
        "open_price",
        "close_price",
        "volume",
        *STANCES,
        "sentiment",
    )


def get_first_dates(merged_days: DataFrame, count: int) -> DataFrame:
    """Return each ticker's first ``count`` rows of a merged table, in date order."""
    date_window = Window.partitionBy("ticker").orderBy("merge_date")
    return (
        merged_days.withColumn("date_no", F.row_number().over(date_window))
        .filter(F.col("date_no") <= count)
        .drop("date_no")
        .sortWithinPartitions("ticker", "merge_date")
    )


def join_same_day_sentiment(
    price_days: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Join each price day with its same-day stance counts and sentiment index.

    A ticker's last day gets neutral sentiment because its overnight period is incomplete.
    """
    is_last_day = F.lead("bar_date").over(bar_date_window()).isNull()
    sentiment = F.when(is_last_day, 0.0).otherwise(sentiment_index())
    return (
        join_bars_with_daily(price_days, daily_counts)
        .filter(has_side("bar_date"))
        .select(*BAR_KEY, *STANCES, sentiment.alias("sentiment"))
    )


def join_sentiment_as_of_open(
    price_days: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """As-of join each price day to the latest index completed before the open, with its age."""
    return (
        join_bars_with_daily(price_days, daily_counts)
        .select(
            *BAR_KEY,
            F.last("trading_day", ignorenulls=True)
            .over(preceding_dates_window())
            .alias("trading_day"),
            F.last(sentiment_index(), ignorenulls=True)
            .over(preceding_dates_window())
            .alias("sentiment"),
        )
        .filter(has_side("bar_date"))
        .withColumn("age_days", F.datediff("bar_date", "trading_day"))
    )


def compute_overnight_sentiment(bars: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the sentiment and the price gap between each close and the next open.

    An overnight period is the after-hours part of the previous bar's trading day plus any full
    trading days without a bar. Messages are therefore aggregated by day, avoiding a range join.
    """
    is_after_hours = ~is_trading_hour(F.hour("message_time"))
    daily_counts = (
        extract_opinions(messages)
        .groupBy("ticker", "trading_day")
        .agg(
            *stance_counts(),
            *(
                F.count_if((F.col("stance") == stance) & is_after_hours).alias(
                    f"late_{stance}"
                )
                for stance in STANCES
            ),
        )
    )

    def sum_prior_overnight_counts(stance: str) -> Column:
        overnight_count = F.when(
            has_side("bar_date"), F.col(f"late_{stance}")
        ).otherwise(F.col(stance))
        return F.zeroifnull(F.sum(overnight_count).over(preceding_dates_window()))

    def lag_one_bar(name: str) -> Column:
        return F.lag(name).over(bar_date_window())

    opening_gap = relative_change(lag_one_bar("close_price"), F.col("open_price"))
    overnight_periods = (
        join_bars_with_daily(bars, daily_counts)
        .withColumns({stance: sum_prior_overnight_counts(stance) for stance in STANCES})
        .filter(has_side("bar_date"))
        .select(
            *BAR_KEY,
            *(
                (F.col(stance) - lag_one_bar(stance)).alias(stance)
                for stance in STANCES
            ),
            opening_gap.alias("opening_gap"),
            lag_one_bar("bar_date").alias("previous_date"),
        )
        .filter(has_side("previous_date"))
    )
    return with_sentiment_index(overnight_periods).select(
        *BAR_KEY, *STANCES, "sentiment", "opening_gap"
    )
