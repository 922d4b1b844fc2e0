"""Reports parameterized by tickers, dates and thresholds. Unknown names are logged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone import defaults
from tickertone.jobs.notices import log, report_problem_names, warn_about_unknown
from tickertone.operators import bars, gaps, inventory, panel, sentiment
from tickertone.operators.inventory import TICKER_STORE
from tickertone.operators.messages import filter_by_author, sentiment_class
from tickertone.operators.pages import get_current_watchers
from tickertone.sources import tables
from tickertone.sources.exports import write_csv, write_lines
from tickertone.sources.message_store import MessageStore, read_ticker_messages
from tickertone.sources.scratch import materialize, new_scratch_path

PREVIEW_DATES = 20


def price_history(
    spark: SparkSession,
    messages: str,
    downloads: str,
    catalogue: str,
    tickers: Sequence[str] | None = None,
    start: date = defaults.STUDY_START,
    end: date = defaults.STUDY_END,
    output: str | None = None,
) -> DataFrame:
    """Build the main report: seven-bar forward return and smoothed sentiment for each bar date.

    Covers the catalogued tickers, optionally filtered to ``tickers`` (case-insensitive). Returns
    use only the bars in the date range, while smoothing may include earlier messages. All tickers
    that have bars but no collection are written to ``uncatalogued_tickers`` under ``output``, or
    under the shared scratch folder by default; the path is logged.
    """
    ticker_messages = read_ticker_messages(spark, messages, tickers)
    prices = tables.read_downloads(spark, downloads, tickers)
    collections = tables.read_catalogue(spark, catalogue)
    known_tickers = inventory.get_catalogued_names(collections, TICKER_STORE)
    warn_about_unknown(tickers, known_tickers)
    report_problem_names(
        inventory.find_uncatalogued_tickers(prices, collections),
        "Tickers with bars but no collection",
        output or new_scratch_path(spark, "reports"),
        "uncatalogued_tickers",
    )
    catalogued_bars = bars.get_latest_bars(
        bars.filter_date_range(prices, start, end)
    ).join(known_tickers, "ticker", "left_semi")
    return panel.price_history(
        catalogued_bars, sentiment.compute_daily_counts(ticker_messages)
    )


def price_sentiment_merge(
    spark: SparkSession,
    messages: str,
    downloads: str,
    output: str,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Full outer join the prices over each ticker's usable history with its daily sentiment.

    Each ticker's first twenty dates are also written as CSV under ``merge_preview``.
    """
    ticker_messages = read_ticker_messages(spark, messages, tickers)
    prices = tables.read_downloads(spark, downloads, tickers)
    warn_about_unknown(tickers, ticker_messages.select("ticker"))
    merged = materialize(
        panel.merge_prices_and_sentiment(bars.get_latest_bars(prices), ticker_messages)
    )
    write_csv(panel.get_first_dates(merged, PREVIEW_DATES), output, "merge_preview")
    return merged


def growth(
    spark: SparkSession,
    downloads: str,
    tickers: Sequence[str] | None = None,
    horizons: Sequence[int] = (defaults.GROWTH_BARS,),
    start: date = defaults.STUDY_START,
    end: date = defaults.STUDY_END,
) -> DataFrame:
    """Compute forward returns from the next open to the close at each horizon, given in bars."""
    prices = tables.read_downloads(spark, downloads, tickers)
    warn_about_unknown(tickers, prices.select(F.lower("ticker")))
    return bars.forward_growth(
        bars.get_latest_bars(bars.filter_date_range(prices, start, end)), horizons
    )


def smoothed_sentiment(
    spark: SparkSession,
    messages: str,
    tickers: Sequence[str] | None = None,
    spans: Sequence[int] = (defaults.SHORT_WINDOW, defaults.LONG_WINDOW),
) -> DataFrame:
    """Compute daily counts and rolling sentiment. Windows include only days that have counts."""
    ticker_messages = read_ticker_messages(spark, messages, tickers)
    warn_about_unknown(tickers, ticker_messages.select("ticker"))
    return sentiment.compute_rolling_sentiment(
        sentiment.compute_daily_counts(ticker_messages), spans
    )


def mining_status(
    spark: SparkSession,
    messages: str,
    catalogue: str,
    output: str,
    tickers: Sequence[str] | None = None,
    start: date = defaults.STUDY_START,
    end: date = defaults.STUDY_END,
) -> DataFrame:
    """Report each ticker's id range, latest unusual gap, resume id and uncovered days in a range.

    Tickers with uncovered days are written to ``mining_list``, which can be passed to ``scrape``.
    """
    ticker_messages = read_ticker_messages(spark, messages, tickers)
    profiles = inventory.build_ticker_profiles(
        ticker_messages, tables.read_catalogue(spark, catalogue)
    )
    if tickers is not None:
        profiles = profiles.filter(
            F.col("ticker").isin([ticker.lower() for ticker in tickers])
        )
    progress = gaps.compute_mining_progress(
        gaps.timeline(ticker_messages),
        defaults.UNUSUAL_GAP_THRESHOLD,
        defaults.MINING_GAP_THRESHOLD,
        start,
        end,
    )
    uncovered = max((end - start).days + 1, 0) - F.zeroifnull("covered_days")
    status = materialize(
        profiles.join(progress, "ticker", "left").select(
            "ticker",
            "min_id",
            "max_id",
            "gap_id",
            "resume_id",
            uncovered.alias("uncovered_days"),
        )
    )
    warn_about_unknown(tickers, status.select("ticker"))
    write_lines(
        status.filter("uncovered_days > 0").select("ticker"), output, "mining_list"
    )
    return status


def top_tickers(
    spark: SparkSession, messages: str, above: int = defaults.LARGE_TICKER_MESSAGES
) -> DataFrame:
    """Rank the tickers with more than ``above`` messages by ascending message count."""
    sizes = inventory.sizes(tables.read_messages(spark, messages), TICKER_STORE)
    return inventory.rank_by_size(sizes.filter(F.col("messages") > above), TICKER_STORE)


def top_watched(
    spark: SparkSession,
    pages: str,
    catalogue: str,
    above: int = defaults.HIGH_WATCHER_THRESHOLD,
) -> DataFrame:
    """Return the catalogued tickers whose latest symbol page shows more than ``above`` watchers."""
    known_tickers = inventory.get_catalogued_names(
        tables.read_catalogue(spark, catalogue), TICKER_STORE
    )
    return (
        get_current_watchers(tables.read_pages(spark, pages))
        .filter(F.col("watchers") > above)
        .join(known_tickers, "ticker", "left_semi")
        .select("ticker", "watchers", "snapshot_id")
    )


def fetch_ticker(spark: SparkSession, store: str, ticker: str) -> DataFrame:
    """Return all messages for one ticker, scanning only its part of the store."""
    collection = MessageStore(spark, store).read_tickers([ticker])
    if collection.isEmpty():
        log.warning("Unknown ticker: %s", ticker.lower())
    return collection.select("id", "author", "created_at", sentiment_class(), "body")


def fetch_user(spark: SparkSession, user_messages: str, user: str) -> DataFrame:
    """Return all messages for one followed user."""
    collection = filter_by_author(tables.read_user_messages(spark, user_messages), user)
    if collection.isEmpty():
        log.warning("Unknown user: %s", user.lower())
    return collection


def check_lists(
    spark: SparkSession,
    lists: Mapping[str, str],
    messages: str,
    user_messages: str,
    catalogue: str,
) -> DataFrame:
    """Classify every name in the given text lists as stored, empty or unknown.

    ``lists`` maps each list's name to its file. The list named ``users`` contains usernames.
    """
    return inventory.validate_lists(
        tables.read_lists(spark, lists),
        tables.read_messages(spark, messages),
        tables.read_user_messages(spark, user_messages),
        tables.read_catalogue(spark, catalogue),
    )
