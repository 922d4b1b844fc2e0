"""Correlations, regressions and backtests that relate message sentiment to prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.defaults import GROWTH_BARS, LONG_WINDOW, SHORT_WINDOW
from tickertone.functions.numbers import (
    correlation,
    relative_change,
    has_multiple_values,
)
from tickertone.functions.sentiment import (
    bull_ratio,
    rolling_counts,
    rolling_index,
    sentiment_index,
)
from tickertone.operators.bars import (
    BAR_KEY,
    bar_date_window,
    explode_wait_days,
    intraday_return,
    forward_return,
)
from tickertone.operators.panel import join_bars_with_daily, along, has_side
from tickertone.operators.rows import explode_variants
from tickertone.operators.sentiment import trading_day_window, with_sentiment_index

# Two regressors are treated as collinear above this absolute correlation.
MAX_COLLINEARITY = 0.9999


def _correlate_by_keys(
    observations: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    return (
        observations.filter(F.col(x_col).isNotNull() & F.col(y_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("pairs"), correlation(x_col, y_col).alias("correlation")
        )
    )


def compute_growth_correlation(
    bars: DataFrame, counts: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Correlate rolling sentiment with forward returns, per ticker and window size."""
    indexes = {
        f"over_{days}": rolling_index(days, along("trading_day"))
        for days in window_sizes
    }
    observations = (
        join_bars_with_daily(bars, counts)
        .withColumns(indexes)
        .filter(has_side("bar_date"))
        .withColumn("growth", forward_return(GROWTH_BARS))
    )
    variants = (
        {"window_days": F.lit(days), "index": F.col(f"over_{days}")}
        for days in window_sizes
    )
    paired = explode_variants(observations, ["ticker", "growth"], variants)
    return _correlate_by_keys(paired, ["ticker", "window_days"], "index", "growth")


def _build_shifted_changes(reach: int) -> list[dict[str, Column]]:
    """Build a lead or lag of ``change`` for each bar offset from ``-reach`` to ``reach``."""
    return [
        {
            "bar_offset": F.lit(offset),
            "change": F.lead("change", offset).over(bar_date_window()),
        }
        for offset in range(-reach, reach + 1)
    ]


def compute_lead_lag_correlation(
    bars: DataFrame, counts: DataFrame, reach: int
) -> DataFrame:
    """Correlate each ticker's daily sentiment with intraday returns up to ``reach`` bars away.

    A peak at a positive offset means that sentiment leads prices; at a negative one, that it lags.
    """
    returns = bars.select(*BAR_KEY, intraday_return().alias("change"))
    observations = join_bars_with_daily(returns, with_sentiment_index(counts)).filter(
        has_side("bar_date")
    )
    paired = explode_variants(
        observations, ["ticker", "sentiment"], _build_shifted_changes(reach)
    )
    return _correlate_by_keys(paired, ["ticker", "bar_offset"], "sentiment", "change")


def compute_quintile_growth(history: DataFrame) -> DataFrame:
    """Compute mean forward returns by month and short-term sentiment quintile across all tickers.

    Observations are pre-aggregated by sentiment value, which has low cardinality as a ratio of
    small integers. Only those distinct values are ranked, so ties always share a quintile.
    """
    growth = F.col("growth_7d")
    observation_count = F.col("observations")
    month_window = Window.partitionBy("month_start")
    count_below = (
        F.sum(observation_count).over(month_window.orderBy("sentiment_3ma"))
        - observation_count
    )
    quintile = 1 + F.floor(
        5 * count_below / F.sum(observation_count).over(month_window)
    )
    return (
        history.dropna(subset=["growth_7d", "sentiment_3ma"])
        .groupBy(F.trunc("bar_date", "month").alias("month_start"), "sentiment_3ma")
        .agg(
            F.count("*").alias("observations"),
            F.sum(growth).alias("total_growth"),
            F.count_if(growth > 0).alias("gains"),
        )
        .withColumn("quintile", quintile.cast("int"))
        .groupBy("month_start", "quintile")
        .agg(
            F.sum(observation_count).alias("observations"),
            (F.sum("total_growth") / F.sum(observation_count)).alias("mean_growth"),
            F.sum("gains").alias("gains"),
        )
    )


def growth_regression(history: DataFrame, min_observations: int) -> DataFrame:
    """Fit a per-ticker OLS regression of forward returns on short-term and long-term sentiment.

    The normal equations are solved from covariances, so all tickers are fitted in one aggregation.
    """
    y_col = "growth_7d"
    short_col = "sentiment_3ma"
    long_col = "sentiment_7ma"
    covariance = F.covar_pop(short_col, long_col)
    determinant = F.var_pop(short_col) * F.var_pop(long_col) - covariance * covariance

    def compute_slope(x_col: str, other_col: str) -> Column:
        numerator = (
            F.covar_pop(y_col, x_col) * F.var_pop(other_col)
            - F.covar_pop(y_col, other_col) * covariance
        )
        return F.try_divide(numerator, determinant)

    short_slope = compute_slope(short_col, long_col)
    long_slope = compute_slope(long_col, short_col)
    explained_variance = short_slope * F.covar_pop(
        y_col, short_col
    ) + long_slope * F.covar_pop(y_col, long_col)
    fit_exprs = {
        "intercept": F.avg(y_col)
        - short_slope * F.avg(short_col)
        - long_slope * F.avg(long_col),
        "slope_3ma": short_slope,
        "slope_7ma": long_slope,
        "r_squared": F.try_divide(explained_variance, F.var_pop(y_col)),
    }
    is_valid_fit = has_multiple_values(y_col) & (
        F.abs(correlation(short_col, long_col)) <= MAX_COLLINEARITY
    )
    return (
        history.dropna(subset=[y_col, short_col, long_col])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("observations"),
            *(
                F.when(is_valid_fit, expr).alias(name)
                for name, expr in fit_exprs.items()
            ),
        )
        .filter(F.col("observations") >= min_observations)
    )


def find_crossovers(counts: DataFrame, trades: DataFrame) -> DataFrame:
    """Find crossovers of short-term and long-term sentiment, with the trade return for each."""
    short_ratio, long_ratio = (
        bull_ratio(*rolling_counts(days, trading_day_window()))
        for days in (SHORT_WINDOW, LONG_WINDOW)
    )
    preceding_window = trading_day_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("lead", short_ratio - long_ratio)
        .withColumn(
            "direction", F.when(F.col("lead") > 0, "up").when(F.col("lead") < 0, "down")
        )
        .withColumn(
            "direction_before",
            F.last("direction", ignorenulls=True).over(preceding_window),
        )
        .filter(F.col("direction") != F.col("direction_before"))
        .join(trades, ["ticker", "trading_day"], "left")
        .select(
            "ticker",
            "trading_day",
            "direction",
            "entry_date",
            F.col("growth").alias("growth_7d"),
        )
    )


def backtest_sentiment_signal(bars: DataFrame, counts: DataFrame) -> DataFrame:
    """Backtest a long/short strategy that trades each ticker's next bar on short-term sentiment.

    Positions are equally weighted, entered at the open and exited at the close, with no
    transaction costs.
    """
    bullish, bearish = rolling_counts(SHORT_WINDOW, along("trading_day"))
    position = F.col("position")
    # This unpartitioned window is safe because its input is aggregated to one row per date.
    wealth = F.product(1 + F.col("mean_return")).over(Window.orderBy("bar_date"))
    return (
        join_bars_with_daily(bars, counts)
        .withColumn("signal", F.signum(bullish - bearish))
        .filter(has_side("bar_date"))
        .withColumns(
            {
                "position": F.lag("signal").over(bar_date_window()),
                "change": intraday_return(),
            }
        )
        .filter((position != 0) & F.col("change").isNotNull())
        .groupBy("bar_date")
        .agg(
            F.count_if(position > 0).alias("longs"),
            F.count_if(position < 0).alias("shorts"),
            F.avg(position * F.col("change")).alias("mean_return"),
        )
        .withColumn("wealth", wealth)
    )


def compute_volume_correlation(bars: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Compute each ticker's Spearman correlation between trading volume and daily message count."""
    ticker_window = Window.partitionBy("ticker")
    is_covered = F.col("bar_date").between(
        F.min("calendar_day").over(ticker_window),
        F.max("calendar_day").over(ticker_window),
    )

    def compute_average_rank(col_name: str) -> Column:
        rank_window = ticker_window.orderBy(col_name)
        return (
            (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
        ).alias(col_name)

    ranks = (
        join_bars_with_daily(bars, daily_counts, "calendar_day")
        .withColumn("is_covered", is_covered)
        .filter(F.col("is_covered") & (F.col("volume") >= 0))
        .fillna(0, ["messages"])
        .select(
            "ticker", compute_average_rank("volume"), compute_average_rank("messages")
        )
    )
    return _correlate_by_keys(
        ranks, ["ticker"], "volume", "messages"
    ).withColumnRenamed("correlation", "rank_correlation")


def run_event_study(bars: DataFrame, spikes: DataFrame, reach: int) -> DataFrame:
    """Compute the mean close-to-close return at each offset from a message spike's first bar."""
    daily_return = relative_change(
        F.lag("close_price").over(bar_date_window()), F.col("close_price")
    )
    shifted_returns = F.array(
        *(variant["change"] for variant in _build_shifted_changes(reach))
    )
    event_windows = bars.withColumn("change", daily_return).select(
        *BAR_KEY, shifted_returns.alias("nearby")
    )
    return (
        explode_wait_days(event_windows, "calendar_day", 0)
        .join(spikes, ["ticker", "calendar_day"], "left_semi")
        .select(F.posexplode_outer("nearby").alias("index", "change"))
        .filter(F.col("change").isNotNull())
        .groupBy((F.col("index") - reach).alias("bar_offset"))
        .agg(
            F.count("*").alias("spikes"),
            F.avg("change").alias("mean_change"),
            F.avg(F.abs("change")).alias("mean_abs_change"),
        )
    )


def compute_peer_correlation(
    pairs: DataFrame, counts: DataFrame, min_days: int
) -> DataFrame:
    """Correlate the daily sentiment of each ticker pair over the days they have in common.

    Each pair is joined to its smaller ticker's days first to limit fan-out. The larger ticker,
    which may have many peers, is then joined on both ticker and day.
    """
    ticker_a = F.col("ticker_a")
    ticker_b = F.col("ticker_b")
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    smaller_sentiment, larger_sentiment = (
        counts.select(
            F.col("ticker").alias(side),
            "trading_day",
            sentiment_index().alias(f"{side}_index"),
        )
        for side in ("smaller", "larger")
    )
    paired = (
        pairs.withColumns(
            {
                "smaller": F.when(a_is_smaller, ticker_a).otherwise(ticker_b),
                "larger": F.when(a_is_smaller, ticker_b).otherwise(ticker_a),
            }
        )
        .join(smaller_sentiment, "smaller")
        .join(larger_sentiment, ["larger", "trading_day"])
    )
    return (
        _correlate_by_keys(
            paired, ["ticker_a", "ticker_b"], "smaller_index", "larger_index"
        )
        .withColumnRenamed("pairs", "common_days")
        .filter(F.col("common_days") >= min_days)
    )
