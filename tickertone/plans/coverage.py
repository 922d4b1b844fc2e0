"""Queries about the completeness of each ticker's mined message history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.defaults import (
    HISTORY_BREAK_THRESHOLD,
    MINING_GAP_THRESHOLD,
    UNUSUAL_GAP_THRESHOLD,
)
from tickertone.jobs import reports
from tickertone.operators import bars, gaps
from tickertone.sources.scratch import new_scratch_path
from tickertone.sources.tables import Tables


def gap_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time gaps between each ticker's consecutive messages."""
    return gaps.label_pauses(gaps.timeline(Tables(spark, data_dir).messages))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gap duration quantiles per ticker to distinguish inactivity from missing data."""
    timeline = gaps.timeline(Tables(spark, data_dir).messages)
    return gaps.compute_pause_quantiles(timeline, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def odd_gap_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's latest gap of at least two days, using both pairwise and full scans."""
    return gaps.compare_pause_scans(
        Tables(spark, data_dir).messages, UNUSUAL_GAP_THRESHOLD
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's mining resume point: its latest gap, or else its oldest message."""
    return gaps.resume_points(
        gaps.timeline(Tables(spark, data_dir).messages), MINING_GAP_THRESHOLD
    )


def coverage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous intervals between each ticker's gaps."""
    return gaps.stretches(
        gaps.timeline(Tables(spark, data_dir).messages), MINING_GAP_THRESHOLD
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps to backfill, newest first, with the price days each leaves uncovered."""
    tables = Tables(spark, data_dir)
    price_days = bars.get_price_days(tables.downloads)
    return gaps.build_backfill_plan(
        gaps.timeline(tables.messages), price_days, MINING_GAP_THRESHOLD
    )


def analysis_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's date range since its last gap of over 100 days, with its price days."""
    tables = Tables(spark, data_dir)
    windows = gaps.find_usable_windows(
        gaps.fine_timeline(tables.messages), HISTORY_BREAK_THRESHOLD
    )
    return gaps.with_price_days(windows, bars.get_price_days(tables.downloads))


def mining_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's number of missing days in the study period and its resume point."""
    tables = Tables(spark, data_dir)
    input_paths = tables.path("ticker_messages"), tables.path("store_collections")
    return reports.mining_status(spark, *input_paths, new_scratch_path(spark, "status"))
