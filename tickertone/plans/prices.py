"""Queries over daily prices, on their own or joined with sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.defaults import GROWTH_BARS, STUDY_END, STUDY_START
from tickertone.jobs import reports
from tickertone.operators import bars, inventory, panel, sentiment
from tickertone.sources.scratch import new_scratch_path
from tickertone.sources.tables import Tables


def _load_study_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.get_latest_bars(
        bars.filter_date_range(
            Tables(spark, data_dir).downloads, STUDY_START, STUDY_END
        )
    )


def price_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest downloaded open and close for each price day in the study period."""
    return _load_study_bars(spark, data_dir).select(
        *bars.BAR_KEY, "open_price", "close_price"
    )


def price_range_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar within its ticker's usable message history."""
    tables = Tables(spark, data_dir)
    return panel.filter_covered_bars(
        bars.get_latest_bars(tables.downloads), tables.messages
    )


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing prices revised by a later download, which affect previously reported returns."""
    return bars.find_price_corrections(Tables(spark, data_dir).downloads)


def forward_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-, two- and seven-bar forward returns from the next open for each study day."""
    return bars.forward_growth(_load_study_bars(spark, data_dir), (1, 2, GROWTH_BARS))


def growth_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-bar forward returns for each ticker's last five price days in the study period."""
    return bars.growth_tail(_load_study_bars(spark, data_dir), horizon=2, count=5)


def next_day_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-to-close change for each price day and the next one."""
    return bars.next_day_delta(_load_study_bars(spark, data_dir))


def missing_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of market days missing from a ticker's prices, which lengthen bar-based horizons."""
    return bars.find_missing_day_runs(
        bars.get_price_days(Tables(spark, data_dir).downloads)
    )


def uncatalogued_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers excluded from the main report because they have bars but no collection."""
    tables = Tables(spark, data_dir)
    return inventory.find_uncatalogued_tickers(tables.downloads, tables.catalogue)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: seven-bar forward returns with three-day and seven-day sentiment."""
    tables = Tables(spark, data_dir)
    return reports.price_history(
        spark,
        tables.path("ticker_messages"),
        tables.path("price_bars"),
        tables.path("store_collections"),
    )


def price_sentiment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the prices in each ticker's usable history with its daily sentiment."""
    tables = Tables(spark, data_dir)
    return reports.price_sentiment_merge(
        spark,
        tables.path("ticker_messages"),
        tables.path("price_bars"),
        new_scratch_path(spark, "merge"),
    )


def price_sentiment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first twenty dates of merged price and sentiment data."""
    tables = Tables(spark, data_dir)
    merged = panel.merge_prices_and_sentiment(
        bars.get_latest_bars(tables.downloads), tables.messages
    )
    return panel.get_first_dates(merged, reports.PREVIEW_DATES)


def price_sentiment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price day in the study period with same-day counts and unsmoothed sentiment."""
    tables = Tables(spark, data_dir)
    price_days = bars.get_price_days(
        bars.filter_date_range(tables.downloads, STUDY_START, STUDY_END)
    )
    return panel.join_same_day_sentiment(
        price_days, sentiment.compute_daily_counts(tables.messages)
    )


def sentiment_asof_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price day with the latest sentiment finalized before its open."""
    tables = Tables(spark, data_dir)
    counts = sentiment.compute_daily_counts(tables.messages)
    return panel.join_sentiment_as_of_open(
        bars.get_price_days(tables.downloads), counts
    )


def overnight_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment between each close and the next open, along with the opening price gap."""
    tables = Tables(spark, data_dir)
    return panel.compute_overnight_sentiment(
        bars.get_latest_bars(tables.downloads), tables.messages
    )
