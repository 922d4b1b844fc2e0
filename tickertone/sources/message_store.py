"""The persistent message store: one row per ticker and id, partitioned by ticker and id range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.joins import MAX_BROADCAST_ROWS, make_ticker_filter
from tickertone.operators.ordering import get_id_block, with_rank
from tickertone.sources import folders, schemas
from tickertone.sources.append_table import AppendTable
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.sources.scratch import materialize
from tickertone.sources.tables import read_messages
from tickertone.sources.ticker_layout import DEFAULT_BUCKETS, PartitionLayout

MESSAGE_KEY = ["ticker", "id"]
IDS_PER_PERIOD = 2**31

# Maximum number of ids or tickers pushed down to Parquet to skip row groups in scanned partitions.
MAX_PUSHED_VALUES = 1000

# Larger id sets are summarised as min/max spans, each within one eighth of a period.
_SPAN_BITS = 28
SPAN_SLOTS = MAX_BROADCAST_ROWS

# reply_id identifies the feed reply a message was ingested from; it is null for other messages.
_SCHEMA = f"{schemas.TICKER_MESSAGES}, reply_id bigint"
# Each insert gets its own ingest_seq range; the lowest range is reserved for imported history.
_SEQUENCE_BITS = 40
# Files are sorted by ticker, so min/max id statistics prune little. These Bloom filters are sized
# per row group, with about a 1% chance of a false positive when probing 1,000 absent ids.
_BLOOM_FILTER_ON_ID = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.fpp#id": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#id": "10",
    "parquet.bloom.filter.max.bytes": str(4 * 2**20),
}
# For these high-cardinality columns, Parquet would build a dictionary per file only to discard it.
_DISABLE_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("ingest_seq", "id", "created_at", "body")
}


@dataclass(frozen=True)
class MessageStore:
    """An insert-only, single-writer Parquet table of messages.

    Any report can read ``path`` as its message table. Each insert is also logged as a numbered load
    under ``_loads``, which is never compacted, for downstream incremental refreshes and streams.
    ``history`` is an optional path to an existing message table that is treated as part of the
    store without being copied, as an alternative to ``import_table``.
    """

    spark: SparkSession
    path: str
    history: str | None = None
    buckets: int = DEFAULT_BUCKETS

    @property
    def table(self) -> PartitionedTable:
        layout = PartitionLayout("id", IDS_PER_PERIOD, buckets=self.buckets)
        options = _BLOOM_FILTER_ON_ID | _DISABLE_DICTIONARY_OPTIONS
        return PartitionedTable(
            self.spark, self.path, _SCHEMA, MESSAGE_KEY, layout, options
        )

    @property
    def loads(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/_loads", _SCHEMA, _DISABLE_DICTIONARY_OPTIONS
        )

    def exists(self) -> bool:
        """Return whether ``path`` is an initialised message store rather than some other table."""
        return "_loads" in folders.list_child_names(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all stored messages."""
        return self._with_history(self.table.read())

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Read a superset of the stored messages matching a batch's tickers and, if present, ids.

        Partitions are pruned regardless of the number of tickers. A large batch's ids may range
        over the whole store, so it is matched using per-ticker id spans.
        """
        if "id" not in batch.columns:
            return self._with_history(self.table.read_near(batch))
        id_count, min_id, max_id = batch.agg(
            F.count("id"), F.min("id"), F.max("id")
        ).first()
        if id_count <= MAX_PUSHED_VALUES:
            return self._with_history(self.table.read_near(batch)).filter(
                _build_id_predicate(batch)
            )
        spans = materialize(_compute_id_spans(batch))
        candidates = self._with_history(self.table.read_near(spans))
        return _prefilter_by_spans(
            candidates.filter(F.col("id").between(min_id, max_id)), spans
        )

    def read_tickers(self, tickers: Sequence[str]) -> DataFrame:
        """Read messages for the given tickers (case-insensitive)."""
        names = [ticker.lower() for ticker in tickers]
        messages = self._with_history(self.table.read_tickers(names))
        return messages.filter(F.col("ticker").isin(names))

    def read_loads(self, first: int, last: int) -> DataFrame:
        """Read messages from an inclusive range of loads, treating ``history`` as load 0."""
        inserted = self.loads.read(first, last)
        return self._with_history(inserted) if first <= 0 <= last else inserted

    def import_table(self, path: str) -> None:
        """Import new messages from a table, skipping it if unchanged since its last import."""
        marker_path = (
            f"{self.path}/_imports/{folders.get_fingerprint(self.spark, path)}"
        )
        if not folders.exists(self.spark, marker_path):
            self.insert_absent(read_messages(self.spark, path))
            folders.create_directory(self.spark, marker_path)

    def insert_absent(
        self, messages: DataFrame, order: Sequence[str] = MESSAGE_KEY
    ) -> DataFrame:
        """Insert messages that are not already stored and return the inserted rows.

        ``messages`` must be unique by ticker and id, and should be cheap to recompute. If it has no
        ``ingest_seq``, rows are sequenced by the ``order`` columns, after all earlier inserts.
        The insert is idempotent: retrying after a failure at any point adds only the missing rows.
        """
        self.recover()
        if self.history or not self.table.is_blank():
            candidate_keys = self.read_near(messages).select(*MESSAGE_KEY)
            # This join order lets Spark broadcast a small batch and avoid shuffling the store.
            existing_keys = candidate_keys.join(
                messages.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi"
            )
            messages = messages.join(existing_keys, MESSAGE_KEY, "left_anti")
        if "ingest_seq" not in messages.columns:
            ingest_seq = F.col("rank_no") + (
                (self.loads.last_load() + 1) << _SEQUENCE_BITS
            )
            ranked = with_rank(messages, [F.col(name) for name in order])
            messages = ranked.withColumn("ingest_seq", ingest_seq)
        load_id = self.loads.append(_select_stored_columns(messages))
        inserted = self.loads.read(load_id, load_id)
        self.table.append(inserted)
        folders.create_directory(self.spark, self._receipt(load_id))
        return inserted

    def recover(self) -> None:
        """Complete an interrupted insert or compaction. Only the writer should call this."""
        self.table.recover()
        load_id = self.loads.last_load()
        if load_id and not folders.exists(self.spark, self._receipt(load_id)):
            self.table.append_absent(self.loads.read(load_id, load_id))
            folders.create_directory(self.spark, self._receipt(load_id))

    def _receipt(self, load_id: int) -> str:
        return f"{self.loads.folder(load_id)}/_in_table"

    def _with_history(self, df: DataFrame) -> DataFrame:
        if self.history is None:
            return df
        return df.union(_select_stored_columns(read_messages(self.spark, self.history)))


def read_ticker_messages(
    spark: SparkSession, path: str, tickers: Sequence[str] | None
) -> DataFrame:
    """Read a message store or plain table, optionally filtered by ticker (case-insensitive)."""
    if tickers is None:
        return read_messages(spark, path)
    return _read_by_ticker_names(spark, path, [ticker.lower() for ticker in tickers])


def read_watchlist_messages(
    spark: SparkSession, path: str, tickers: DataFrame
) -> DataFrame:
    """Read messages for a watchlist of any size. For a store, scan only the matching buckets."""
    ticker_rows = tickers.take(MAX_PUSHED_VALUES + 1)
    if len(ticker_rows) <= MAX_PUSHED_VALUES:
        return _read_by_ticker_names(spark, path, [row.ticker for row in ticker_rows])
    store = MessageStore(spark, path)
    candidates = (
        store.read_near(tickers) if store.exists() else read_messages(spark, path)
    )
    return candidates.drop("reply_id").transform(make_ticker_filter(tickers))


def _read_by_ticker_names(
    spark: SparkSession, path: str, names: list[str]
) -> DataFrame:
    store = MessageStore(spark, path)
    if store.exists():
        return store.table.read_tickers(names).drop("reply_id")
    return read_messages(spark, path).filter(F.col("ticker").isin(names))


def _build_id_predicate(batch: DataFrame) -> Column:
    """Build an IN predicate from a small batch's ids for pushdown to Parquet's Bloom filters."""
    ids = {row.id for row in batch.select("id").dropna().collect()}
    return (
        F.expr(f"id IN ({', '.join(f'{message_id}L' for message_id in ids)})")
        if ids
        else F.lit(False)
    )


def _compute_id_spans(batch: DataFrame) -> DataFrame:
    """Return the minimum and maximum ``id`` for each ticker and id block in the batch."""
    grouped = batch.groupBy(
        "ticker", get_id_block(F.col("id"), _SPAN_BITS).alias("part")
    )
    return grouped.agg(F.min("id").alias("id"), F.max("id").alias("high")).drop("part")


def _prefilter_by_spans(stored_messages: DataFrame, spans: DataFrame) -> DataFrame:
    """Return a superset of the messages within the spans, without shuffling stored messages.

    Spans are hashed into a fixed number of slots, which can be broadcast regardless of batch
    size. Colliding spans are merged, which can only add false positives.
    """
    slot = F.pmod(
        F.xxhash64("ticker", get_id_block(F.col("id"), _SPAN_BITS)), F.lit(SPAN_SLOTS)
    )
    slot_bounds = spans.groupBy(slot.alias("slot")).agg(
        F.min("id").alias("low"), F.max("high").alias("high")
    )
    join_condition = (slot == F.col("slot")) & F.col("id").between(
        F.col("low"), F.col("high")
    )
    return stored_messages.join(F.broadcast(slot_bounds), join_condition, "left_semi")


def _select_stored_columns(df: DataFrame) -> DataFrame:
    if "reply_id" not in df.columns:
        df = df.withColumn("reply_id", F.lit(None).cast("long"))
    return df.select(*StructType.fromDDL(_SCHEMA).names)
