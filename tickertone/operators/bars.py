"""Daily price bars and returns. Horizons are measured in bars, not calendar days."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.functions.numbers import finite_or_null, relative_change
from tickertone.operators.rows import explode_variants

BAR_KEY = ["ticker", "bar_date"]
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

# A signal expires if the market does not open within this many days.
MAX_WAIT_DAYS = 5


def bar_date_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. Partition size is bounded by the date range."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def forward_return(horizon: int) -> Column:
    """Compute the return from the next bar's open to the close ``horizon`` bars ahead."""
    return relative_change(
        F.lead("open_price").over(bar_date_window()),
        F.lead("close_price", horizon).over(bar_date_window()),
    )


def intraday_return() -> Column:
    """Compute a bar's open-to-close return."""
    return relative_change(F.col("open_price"), F.col("close_price"))


def is_plausible() -> Column:
    """Check that a bar is complete, with positive prices and an open and close in [low, high]."""
    low = F.col("low_price")
    high = F.col("high_price")
    return (
        (low > 0)
        & F.col("open_price").between(low, high)
        & F.col("close_price").between(low, high)
        & (F.col("volume") >= 0)
    ).eqNullSafe(True)


def clean_downloads(downloads: DataFrame) -> DataFrame:
    """Lowercase tickers and replace non-finite prices with null."""
    return downloads.withColumns(
        {
            "ticker": F.lower("ticker"),
            **{name: finite_or_null(F.col(name)) for name in PRICE_COLUMNS},
        }
    )


def latest_value_aggregates(
    columns: Iterable[str] = (*PRICE_COLUMNS, "volume")
) -> list[Column]:
    """Build aggregates that take each column from a bar's latest download, including nulls."""
    return [F.max_by(name, "fetch_id").alias(name) for name in columns]


def get_latest_bars(downloads: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the latest download."""
    return clean_downloads(downloads).groupBy(*BAR_KEY).agg(*latest_value_aggregates())


def audit_bars(downloads: DataFrame) -> DataFrame:
    """Return the latest version of each bar with its fetch id, version count and validity flag."""
    return (
        clean_downloads(downloads)
        .groupBy(*BAR_KEY)
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            *latest_value_aggregates(),
            F.count_distinct("fetch_id").alias("versions"),
        )
        .withColumn("plausible", is_plausible())
    )


def get_price_days(downloads: DataFrame) -> DataFrame:
    """Return each ticker's distinct bar dates, regardless of price validity."""
    return clean_downloads(downloads).select(*BAR_KEY).distinct()


def filter_date_range(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Filter bars or downloads to dates between ``start`` and ``end``, inclusive."""
    return bars.filter(F.col("bar_date").between(start, end))


def forward_growth(bars: DataFrame, horizons: Iterable[int]) -> DataFrame:
    """Compute forward returns from the next open, with one row per bar and horizon."""
    variants = (
        {"horizon": F.lit(horizon), "growth": forward_return(horizon)}
        for horizon in horizons
    )
    return explode_variants(bars, BAR_KEY, variants)


def growth_tail(bars: DataFrame, horizon: int, count: int) -> DataFrame:
    """Return each ticker's last ``count`` bars with their forward returns."""
    is_in_tail = F.lead("bar_date", count).over(bar_date_window()).isNull()
    return_column = f"growth_{horizon}d"
    return (
        bars.withColumns(
            {return_column: forward_return(horizon), "in_tail": is_in_tail}
        )
        .filter("in_tail")
        .select(*BAR_KEY, "open_price", "close_price", return_column)
    )


def next_day_delta(bars: DataFrame) -> DataFrame:
    """Compute the intraday return of each bar and the next. The last bar falls back to its own."""
    is_last = F.lead("bar_date").over(bar_date_window()).isNull()
    next_change = F.lead("price_change").over(bar_date_window())
    return bars.select(*BAR_KEY, intraday_return().alias("price_change")).withColumn(
        "next_day_delta", F.when(is_last, F.col("price_change")).otherwise(next_change)
    )


def explode_wait_days(
    bars: DataFrame, day_column: str, min_wait_days: int
) -> DataFrame:
    """Explode each bar into one row per signal date for which it is the first eligible bar.

    The wait ranges from ``min_wait_days`` to ``MAX_WAIT_DAYS``. This turns a forward as-of join
    from signals to bars into an equi-join on ticker and ``day_column``.
    """
    days_since_previous = F.datediff(
        "bar_date", F.lag("bar_date").over(bar_date_window())
    )
    longest_wait = F.least(
        days_since_previous + (min_wait_days - 1), F.lit(MAX_WAIT_DAYS)
    )
    return (
        bars.withColumn("longest_wait", longest_wait)
        .withColumn("wait", F.explode(F.sequence(F.lit(min_wait_days), "longest_wait")))
        .select(*bars.columns, F.date_sub("bar_date", "wait").alias(day_column))
    )


def simulate_trades(bars: DataFrame, horizon: int) -> DataFrame:
    """Simulate buying at the next open and holding ``horizon`` bars, per ticker and trading day."""
    trades = bars.select(
        *BAR_KEY,
        F.col("open_price").alias("entry_price"),
        F.lead("bar_date", horizon - 1).over(bar_date_window()).alias("exit_date"),
        F.lead("close_price", horizon - 1).over(bar_date_window()).alias("exit_price"),
    ).withColumn("growth", relative_change(F.col("entry_price"), F.col("exit_price")))
    return explode_wait_days(trades, "trading_day", 1).withColumnRenamed(
        "bar_date", "entry_date"
    )


def find_missing_day_runs(price_days: DataFrame) -> DataFrame:
    """Find each ticker's runs of missing market days (dates on which any ticker has a bar)."""
    # One row per date, so the calendar fits in one partition and can be broadcast at any scale.
    calendar_window = Window.orderBy("bar_date")
    calendar = (
        price_days.select("bar_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(calendar_window).cast("long"),
                "day_before": F.lag("bar_date").over(calendar_window),
                "day_after": F.lead("bar_date").over(calendar_window),
            }
        )
    )
    return (
        price_days.join(F.broadcast(calendar), "bar_date")
        .select(
            "ticker",
            F.lag("day_after").over(bar_date_window()).alias("first_missing"),
            F.col("day_before").alias("last_missing"),
            (F.col("day_no") - F.lag("day_no").over(bar_date_window()) - 1).alias(
                "missing_days"
            ),
        )
        .filter(F.col("missing_days") > 0)
    )


def find_price_corrections(downloads: DataFrame) -> DataFrame:
    """Find bars whose close price differs between their first and latest download."""
    first_close = F.col("first_close")
    current_close = F.col("current_close")
    return (
        clean_downloads(downloads)
        .groupBy(*BAR_KEY)
        .agg(
            F.min("fetch_id").alias("first_fetch_id"),
            F.max("fetch_id").alias("current_fetch_id"),
            F.min_by("close_price", "fetch_id").alias("first_close"),
            F.max_by("close_price", "fetch_id").alias("current_close"),
        )
        .filter(~first_close.eqNullSafe(current_close))
        .withColumn("revision", relative_change(first_close, current_close))
    )
