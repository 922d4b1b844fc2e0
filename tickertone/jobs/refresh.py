"""Derived tables that are refreshed incrementally instead of being rebuilt.

All are stored as plain partitioned Parquet under one ``tables`` folder. Each table commits a
checkpoint of the input loads it has applied together with its rows. A refresh therefore rewrites
only the changed partitions and never double-counts when it is retried or resumed. It can run
concurrently with writes to the store or its compaction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.defaults import COMPACTION_INTERVAL, GROWTH_BARS, LONG_WINDOW
from tickertone.functions.sentiment import stance_counts, stance_sums
from tickertone.jobs.mining import store_replies
from tickertone.operators import bars, panel
from tickertone.operators.messages import extract_opinions
from tickertone.operators.sentiment import DAY_KEY, with_sentiment_index
from tickertone.sources import schemas
from tickertone.sources.append_table import AppendTable
from tickertone.sources.message_store import MessageStore
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.sources.scratch import materialize
from tickertone.sources.tables import read_downloads, read_replies
from tickertone.sources.ticker_layout import build_daily_layout

# Checkpoint of a table that has applied no loads, not even load 0 (the historical data).
_NO_LOAD_ID = -1

_BARS_SCHEMA = """
    ticker string, bar_date date, fetch_id bigint, open_price double, high_price double,
    low_price double, close_price double, volume bigint, versions bigint, plausible boolean
"""
_SENTIMENT_SCHEMA = """
    ticker string, trading_day date, bullish bigint, bearish bigint, sentiment double, added bigint
"""
_PRICE_HISTORY_SCHEMA = """
    ticker string, bar_date date, growth_7d double, sentiment_3ma double, sentiment_7ma double
"""


@dataclass(frozen=True)
class DerivedTables:
    """The latest bars, daily sentiment and price history tables, stored under one folder."""

    spark: SparkSession
    folder: str

    @property
    def bars(self) -> PartitionedTable:
        return self._daily_table("bars", _BARS_SCHEMA, "bar_date")

    @property
    def sentiment(self) -> PartitionedTable:
        """Daily counts and sentiment index. ``added`` counts the opinions from the feed."""
        return self._daily_table("sentiment", _SENTIMENT_SCHEMA, "trading_day")

    @property
    def price_history(self) -> PartitionedTable:
        return self._daily_table("price_history", _PRICE_HISTORY_SCHEMA, "bar_date")

    def bring_up_to_date(
        self, store: MessageStore, downloads: DataFrame | None = None
    ) -> None:
        """Refresh all three tables with new downloads and newly stored messages."""
        if downloads is not None:
            self.load_bars(downloads)
        self.refresh_sentiment(store)
        self.refresh_price_history(store)

    def load_bars(self, downloads: DataFrame) -> None:
        """Archive downloads and upsert the affected bars, resolved from all versions seen so far.

        Also applies any downloads that an interrupted run archived but did not apply.
        """
        load_id = self._downloads.append(bars.clean_downloads(downloads))
        (applied_id,) = self.bars.position() or [_NO_LOAD_ID]
        pending = self._downloads.read(applied_id + 1, load_id)
        path = f"{self.folder}/bar_versions"
        layout = self.bars.layout
        versions = PartitionedTable(
            self.spark, path, schemas.PRICE_DOWNLOADS, layout=layout
        )
        versions.append(pending)
        affected_versions = versions.read(matching=pending.select(*bars.BAR_KEY))
        self.bars.upsert(bars.audit_bars(affected_versions), position=[load_id])
        if load_id % COMPACTION_INTERVAL == 0:
            versions.compact()

    def refresh_sentiment(self, store: MessageStore) -> None:
        """Merge newly stored messages into the daily counts, including late-arriving ones."""
        (applied_id,) = self.sentiment.position() or [_NO_LOAD_ID]
        latest_id = store.loads.last_settled_load()
        if latest_id < applied_id:
            raise ValueError(
                f"The tables in {self.folder} were not built from {store.path}."
            )
        if latest_id == applied_id:
            return
        daily = (
            extract_opinions(store.read_loads(first=applied_id + 1, last=latest_id))
            .groupBy(*DAY_KEY)
            .agg(*stance_counts(), F.count("reply_id").alias("added"))
        )
        if applied_id != _NO_LOAD_ID:
            daily = materialize(daily)
            existing = self.sentiment.read(matching=daily.select(*DAY_KEY)).select(
                *daily.columns
            )
            daily = (
                daily.union(existing)
                .groupBy(*DAY_KEY)
                .agg(*stance_sums(), F.sum("added").alias("added"))
            )
        self.sentiment.upsert(with_sentiment_index(daily), position=[latest_id])

    def refresh_price_history(self, store: MessageStore) -> None:
        """Recompute the windows around changed bars and days, and upsert the rows that differ."""
        inputs = (self.bars, self.sentiment)
        applied_ids = self.price_history.position()
        latest_ids = [
            load_id for table in inputs for load_id in table.position() or [_NO_LOAD_ID]
        ]
        if applied_ids == latest_ids:
            return
        if applied_ids:
            downloads = self._downloads.read(applied_ids[0] + 1, latest_ids[0])
            opinions = extract_opinions(
                store.read_loads(applied_ids[1] + 1, latest_ids[1])
            )
            updates = self._revised_price_history(
                downloads[list(bars.BAR_KEY)].union(opinions[DAY_KEY])
            )
        else:
            updates = panel.price_history(*(table.read() for table in inputs))
        self.price_history.upsert(updates, position=latest_ids)

    @property
    def _downloads(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/downloads", schemas.PRICE_DOWNLOADS
        )

    def _revised_price_history(self, changed_keys: DataFrame) -> DataFrame:
        spans = self.bars.layout.spans(changed_keys)
        revisions = materialize(
            panel.compute_price_history_revisions(
                self.bars.read_around(spans, before=GROWTH_BARS, after=GROWTH_BARS),
                self.sentiment.read_around(
                    spans, before=LONG_WINDOW - 1, after=LONG_WINDOW - 1
                ),
            )
        )
        return panel.get_changed_rows(
            revisions, self.price_history.read(revisions.select(*bars.BAR_KEY))
        )

    def _daily_table(
        self, name: str, schema: str, date_column: str
    ) -> PartitionedTable:
        path = f"{self.folder}/{name}"
        return PartitionedTable(
            self.spark,
            path,
            schema,
            ["ticker", date_column],
            build_daily_layout(date_column),
        )


def load_bars(spark: SparkSession, downloads: str, tables: str) -> DataFrame:
    """Upsert price downloads into the bars table. Idempotent and independent of load order."""
    derived = DerivedTables(spark, tables)
    derived.load_bars(read_downloads(spark, downloads))
    return derived.bars.read()


def refresh_sentiment(
    spark: SparkSession,
    store: str,
    tables: str,
    history: str | None = None,
    feed: str | None = None,
    feed_format: str = "json",
) -> DataFrame:
    """Refresh the daily sentiment table from the store, and then from a feed if given."""
    message_store = MessageStore(spark, store, history)
    derived = DerivedTables(spark, tables)
    derived.refresh_sentiment(message_store)
    if feed:
        store_replies(message_store, read_replies(spark, feed, feed_format))
        derived.refresh_sentiment(message_store)
    return derived.sentiment.read()


def refresh_price_history(
    spark: SparkSession,
    store: str,
    tables: str,
    history: str | None = None,
    feed: str | None = None,
    downloads: str | None = None,
    feed_format: str = "json",
) -> DataFrame:
    """Refresh the price history table, after ingesting a feed and downloads if given."""
    message_store = MessageStore(spark, store, history)
    derived = DerivedTables(spark, tables)
    if feed:
        store_replies(message_store, read_replies(spark, feed, feed_format))
    derived.bring_up_to_date(
        message_store, read_downloads(spark, downloads) if downloads else None
    )
    return derived.price_history.read()
