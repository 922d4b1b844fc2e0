"""Streaming jobs that ingest mined messages and monitor feed health and mining progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.defaults import COMPACTION_INTERVAL, MINING_GAP_THRESHOLD
from tickertone.jobs.mining import store_replies
from tickertone.joins import prepare_for_skew_join
from tickertone.operators import gaps
from tickertone.operators.feed import (
    CALL_OUTCOME_SCHEMA,
    decode_replies,
    compute_feed_health,
    compute_call_outcomes,
)
from tickertone.operators.messages import sentiment_class
from tickertone.operators.ordering import get_id_block
from tickertone.sources import schemas
from tickertone.sources.message_store import MESSAGE_KEY, MessageStore
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.sources.scratch import cached, materialize
from tickertone.sources.ticker_layout import DEFAULT_BUCKETS, PartitionLayout
from tickertone.streaming.runner import (
    read_file_stream,
    read_message_stream,
    run_with_batch_id,
)

# Id blocks are rolled up into ranges of 2**9, and ranges into regions of 2**16, before the final
# per-ticker aggregation. This limits each step to 2**17 rows per ticker for any id distribution.
_RANGE_BITS = 9
_REGION_BITS = 16
_BLOCK_LAYOUT = PartitionLayout("block", period_length=2**_RANGE_BITS)
_RANGE_LAYOUT = PartitionLayout("block", period_length=2**_REGION_BITS)
_HOUR_LAYOUT = PartitionLayout("hour_start", period_length=128, in_days=True)

# Per-block summaries are also stored when a ticker's range has more messages than this. Smaller
# ranges would have nearly as many summaries as messages.
CROWDED_RANGE = 2**14
_ALL_PARTS = -1


def _append_batch(table: PartitionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch and compact periodically. Readers must deduplicate replayed batches."""
    table.append(batch_df)
    if (batch_id + 1) % COMPACTION_INTERVAL == 0:
        table.compact()


def ingest(
    spark: SparkSession,
    feed: str,
    store: str,
    import_from: str | None = None,
    feed_format: str = "json",
    buckets: int = DEFAULT_BUCKETS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    archive: str | None = None,
    compact_every: int | None = None,
) -> DataFrame:
    """Deduplicate and store the tagged messages from feed replies, and quarantine invalid replies.

    Messages are deduplicated against the store itself, so the stream is stateless.
    ``import_from`` is a message table to import into the store first. If ``compact_every`` is set,
    the store's small files are compacted at that batch interval.
    """
    message_store = MessageStore(spark, store, buckets=buckets)
    if import_from:
        message_store.import_table(import_from)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_replies(message_store, batch_df)
        if compact_every and (batch_id + 1) % compact_every == 0:
            message_store.table.compact()

    reply_stream = read_file_stream(
        spark, feed, schemas.FEED_REPLIES, files_per_batch, archive, feed_format
    )
    run_with_batch_id(reply_stream, write_batch, store, poll_seconds)
    is_new = F.col("reply_id").isNotNull().alias("is_new")
    return message_store.read().select(
        *MESSAGE_KEY, is_new, "created_at", sentiment_class(), "body"
    )


def feed_health_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of ``feed_health``."""
    schema = """
        ticker string, hour_start timestamp_ntz, replies bigint, bad_replies bigint,
        empty_replies bigint, delivered bigint, tagged bigint, lowest_id bigint
    """
    key = ["ticker", "hour_start"]
    return PartitionedTable(spark, f"{output}/feed_health", schema, key, _HOUR_LAYOUT)


def feed_health(
    spark: SparkSession,
    feed: str,
    output: str,
    feed_format: str = "json",
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Maintain counts of calls, failures, empty pages and tagged messages per ticker and hour.

    A reply may be redelivered at any time, so all calls are stored in a table rather than in
    unbounded streaming state. Each batch recomputes only the hours it affects.
    """
    calls_table = PartitionedTable(
        spark, f"{output}/calls", CALL_OUTCOME_SCHEMA, layout=_HOUR_LAYOUT
    )
    table = feed_health_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _append_batch(calls_table, batch_df, batch_id)
            table.upsert(
                compute_feed_health(
                    calls_table.read(
                        matching=prepare_for_skew_join(batch_df[table.key].distinct())
                    )
                )
            )

    reply_stream = read_file_stream(
        spark, feed, schemas.FEED_REPLIES, files_per_batch, archive, feed_format
    )
    call_outcomes = compute_call_outcomes(decode_replies(reply_stream)).dropna(
        subset=table.key
    )
    run_with_batch_id(call_outcomes, write_batch, output, poll_seconds)
    return table.read()


def resume_points_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the output table of ``resume_points``."""
    schema = "ticker string, messages bigint, holes bigint, resume_id bigint"
    return PartitionedTable(spark, f"{output}/resume_points", schema, ["ticker"])


def resume_points(
    spark: SparkSession,
    messages: str,
    output: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Update each ticker's gap count and resume point after every batch of messages.

    A late message can fall between any two others, so all ids and timestamps are stored in a table
    rather than in streaming state. Each batch rereads the messages in the id ranges it affects,
    plus one summary row for every other range of its tickers. In a dense range, it rereads only
    the blocks near its own messages and uses summaries for the rest.
    """
    timeline_table = PartitionedTable(
        spark, f"{output}/timeline", gaps.TIMELINE_SCHEMA, layout=_BLOCK_LAYOUT
    )
    blocks_table, ranges_table = (
        PartitionedTable(
            spark, f"{output}/{name}", gaps.BLOCK_SUMMARY_SCHEMA, gaps.BLOCK_KEY, layout
        )
        for name, layout in (("blocks", _BLOCK_LAYOUT), ("ranges", _RANGE_LAYOUT))
    )
    table = resume_points_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _append_batch(timeline_table, batch_df, batch_id)
            affected_ranges = materialize(_get_affected_ranges(batch_df, ranges_table))
        summaries = _recompute_summaries(affected_ranges, timeline_table, blocks_table)
        ranges_table.upsert(
            gaps.roll_up_summaries(summaries, MINING_GAP_THRESHOLD, _RANGE_BITS)
        )
        range_summaries = ranges_table.read(matching=affected_ranges.select("ticker"))
        region_summaries = gaps.roll_up_summaries(
            range_summaries, MINING_GAP_THRESHOLD, _REGION_BITS
        )
        latest_islands = gaps.get_latest_islands(region_summaries, MINING_GAP_THRESHOLD)
        table.upsert(latest_islands.withColumnRenamed("start_id", "resume_id"))

    message_stream = read_message_stream(spark, messages, files_per_batch, archive)
    timeline_stream = gaps.timeline(message_stream, block=get_id_block(F.col("id")))
    run_with_batch_id(timeline_stream, write_batch, output, poll_seconds)
    return table.read()


def _get_affected_ranges(
    batch_df: DataFrame, ranges_table: PartitionedTable
) -> DataFrame:
    """Return a batch's id ranges with an ``is_crowded`` flag and a bitmask of ``parts`` to reread.

    A replayed batch may be counted twice, which only flags a range as dense slightly early.
    """
    ranges_table.recover()
    batch_ranges = batch_df.groupBy(
        "ticker", F.shiftright("block", _RANGE_BITS).alias("block")
    ).agg(F.count("*").alias("arrived"), F.bit_or(_range_part_bitmask()).alias("parts"))
    batch_ranges = materialize(batch_ranges)
    existing_count = F.zeroifnull("block_messages")
    return batch_ranges.join(
        ranges_table.read_near(batch_ranges), gaps.BLOCK_KEY, "left"
    ).select(
        "ticker",
        F.shiftleft("block", _RANGE_BITS).alias("first_block"),
        (existing_count + F.col("arrived") > CROWDED_RANGE).alias("is_crowded"),
        F.when(existing_count > CROWDED_RANGE, F.col("parts"))
        .otherwise(_ALL_PARTS)
        .alias("parts"),
    )


def _recompute_summaries(
    affected_ranges: DataFrame,
    timeline_table: PartitionedTable,
    blocks_table: PartitionedTable,
) -> DataFrame:
    """Recompute one summary per affected range, or upsert and return one per block if dense."""
    timeline_df = (
        _read_ranges(timeline_table, affected_ranges)
        .filter(F.col("parts").bitwiseAND(_range_part_bitmask()) != 0)
        .selectExpr(
            "ticker",
            "if(is_crowded, block, first_block) AS block",
            "id",
            "message_time",
        )
    )
    # Repartition by block first, so deduplicating replayed batches needs no extra shuffle.
    summaries = gaps.summarise_blocks(
        timeline_df.repartition(*gaps.BLOCK_KEY).distinct(), MINING_GAP_THRESHOLD
    )
    summaries = materialize(summaries)
    dense_ranges = affected_ranges.filter("is_crowded")
    if dense_ranges.isEmpty():
        return summaries
    columns = summaries.columns
    blocks_table.upsert(_join_ranges(summaries, dense_ranges, "left_semi"))
    sparse_summaries = _join_ranges(summaries, dense_ranges, "left_anti")
    return sparse_summaries[columns].union(
        _read_ranges(blocks_table, dense_ranges)[columns]
    )


def _range_part_bitmask() -> Column:
    """Return a bitmask marking which of its range's 64 equal parts contains the block."""
    return F.expr(f"shiftleft(1L, int(shiftright(block, {_RANGE_BITS - 6}) & 63))")


def _read_ranges(table: PartitionedTable, ranges: DataFrame) -> DataFrame:
    return _join_ranges(
        table.read_near(ranges.withColumnRenamed("first_block", "block")), ranges
    )


def _join_ranges(df: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    keyed_df = df.withColumn(
        "first_block", F.col("block").bitwiseAND(-(2**_RANGE_BITS))
    )
    return keyed_df.join(ranges, ["ticker", "first_block"], how)
