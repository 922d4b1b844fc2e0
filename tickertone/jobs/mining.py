"""Jobs that ingest messages from landed feed replies into the store.

In every job, ``store`` is the directory of a ``MessageStore`` and ``history`` is an optional
message table whose rows are treated as already stored. Each job is safe to rerun after an
interruption at any point. Auxiliary tables are kept in the store directory, under names that
message readers ignore.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone import defaults
from tickertone.jobs.notices import log, report_problem_names, warn_about_unknown
from tickertone.joins import make_ticker_filter
from tickertone.operators import backfill, gaps, inventory
from tickertone.operators.catch_up import read_until_duplicate
from tickertone.operators.feed import (
    DELIVERY_ORDER,
    REJECTED_REPLY_SCHEMA,
    decode_replies,
    explode_deliveries,
    deduplicate_valid_replies,
    compute_call_outcomes,
    get_rejected_replies,
    filter_requested_range,
    get_storable_messages,
)
from tickertone.operators.messages import explode_cashtags, sentiment_class
from tickertone.operators.pages import get_stream_ids
from tickertone.operators.resume_history import with_resume_points_as_of
from tickertone.sources.message_store import MESSAGE_KEY, MessageStore
from tickertone.sources.partitioned_table import PartitionedTable
from tickertone.sources.scratch import cached, materialize
from tickertone.sources.tables import (
    read_catalogue,
    read_list,
    read_pages,
    read_replies,
    read_user_messages,
)
from tickertone.sources.ticker_layout import DEFAULT_BUCKETS, PartitionLayout


def quarantine_table(spark: SparkSession, base_dir: str) -> PartitionedTable:
    """Return the table of rejected replies and rejection reasons. ``reply_id`` may be null."""
    schema = f"{REJECTED_REPLY_SCHEMA}, fingerprint bigint"
    layout = PartitionLayout("fetched_at", period_length=128, in_days=True, buckets=1)
    return PartitionedTable(
        spark, f"{base_dir}/_rejected_replies", schema, ["fingerprint"], layout
    )


def early_stops_table(spark: SparkSession, store: str) -> PartitionedTable:
    """Return the table of partially read replies and the duplicate message each stopped at."""
    schema = "reply_id bigint, ticker string, pos int, id bigint"
    layout = PartitionLayout("reply_id", period_length=2**20, buckets=1)
    return PartitionedTable(
        spark, f"{store}/_early_stops", schema, ["reply_id"], layout
    )


def resume_points_table(spark: SparkSession, store: str) -> PartitionedTable:
    """Return the table of each listed ticker's resume point as of its last scrape."""
    schema = "ticker string, stream_id string, stored_before bigint, added bigint, resume_id bigint"
    return PartitionedTable(spark, f"{store}/_resume_points", schema, ["ticker"])


def _quarantine_bad_replies(decoded_df: DataFrame, base_dir: str) -> None:
    rejected_df = get_rejected_replies(decoded_df)
    table = quarantine_table(rejected_df.sparkSession, base_dir)
    table.append_absent(
        rejected_df.withColumn("fingerprint", F.xxhash64(*rejected_df.columns))
    )


def store_replies(store: MessageStore, replies_df: DataFrame) -> DataFrame:
    """Insert new tagged messages, quarantine invalid replies, and return the inserted rows."""
    with cached(decode_replies(replies_df)) as decoded_df, cached(
        get_storable_messages(explode_deliveries(decoded_df))
    ) as incoming_df:
        _quarantine_bad_replies(decoded_df, store.path)
        return store.insert_absent(incoming_df, DELIVERY_ORDER)


def _store_until_duplicate(store: MessageStore, decoded_df: DataFrame) -> DataFrame:
    """Ingest each reply up to its first duplicate; return deliveries read with ``is_duplicate``."""
    store.recover()
    deliveries_df = materialize(
        explode_deliveries(deduplicate_valid_replies(decoded_df))
    )
    # Ignore rows an interrupted run inserted from these same replies, or a rerun would stop early.
    stored_df = store.read_near(deliveries_df)
    from_other_replies_df = stored_df.filter(F.col("reply_id").isNotNull()).join(
        deliveries_df.select("reply_id").distinct(), "reply_id", "left_anti"
    )
    existing_df = stored_df.filter(F.col("reply_id").isNull()).unionByName(
        from_other_replies_df
    )
    redelivered_df = existing_df.join(
        deliveries_df.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi"
    )
    processed_df = materialize(read_until_duplicate(deliveries_df, redelivered_df))
    # Messages in the history table are already flagged as duplicates, so skip a second lookup.
    replace(store, history=None).insert_absent(
        processed_df.filter(~F.col("is_duplicate")), DELIVERY_ORDER
    )
    return processed_df


def decode_feed(
    spark: SparkSession, feed: str, output: str, feed_format: str = "json"
) -> DataFrame:
    """Return all delivered messages within the requested range and quarantine invalid replies."""
    decoded_df = materialize(decode_replies(read_replies(spark, feed, feed_format)))
    _quarantine_bad_replies(decoded_df, output)
    return filter_requested_range(
        explode_deliveries(deduplicate_valid_replies(decoded_df))
    )


def ingest_feed(
    spark: SparkSession,
    feed: str,
    store: str,
    import_from: str | None = None,
    feed_format: str = "json",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Deduplicate and ingest the feed's tagged messages, and return all stored messages.

    ``import_from`` is a message table to copy into the store first. The earliest delivery of each
    message is kept, and stored messages are never updated.
    """
    message_store = MessageStore(spark, store, buckets=buckets)
    if import_from:
        message_store.import_table(import_from)
    store_replies(message_store, read_replies(spark, feed, feed_format))
    return message_store.read().select(
        *MESSAGE_KEY, "author", "created_at", sentiment_class(), "body", "reply_id"
    )


def ingest_until_duplicate(
    spark: SparkSession,
    feed: str,
    store: str,
    history: str | None = None,
    feed_format: str = "json",
) -> DataFrame:
    """Ingest each reply's tagged messages up to the first duplicate and return the inserted rows.

    A duplicate indicates that ingestion has caught up with the stored data. Each reply that stops
    early is recorded in ``early_stops_table``.
    """
    decoded_df = decode_replies(read_replies(spark, feed, feed_format))
    processed_df = _store_until_duplicate(
        MessageStore(spark, store, history), decoded_df
    )
    early_stops_table(spark, store).upsert(processed_df.filter("is_duplicate"))
    return processed_df.filter(~F.col("is_duplicate")).select(
        *MESSAGE_KEY, *DELIVERY_ORDER, sentiment_class()
    )


def scrape_round(
    spark: SparkSession,
    ticker_list: str,
    pages: str,
    feed: str,
    store: str,
    history: str | None = None,
    feed_format: str = "json",
) -> DataFrame:
    """Run one ingestion pass for the listed tickers, then upsert and return their resume points.

    No messages are ingested for tickers whose latest symbol page has no stream ID. These tickers
    are reported under ``_reports/tickers_without_stream`` in the store directory.
    """
    message_store = MessageStore(spark, store, history)
    stream_ids_df = get_stream_ids(read_pages(spark, pages)).select(
        "ticker", "stream_id"
    )
    tickers_df = materialize(
        inventory.parse_name_list(read_list(spark, ticker_list)).join(
            stream_ids_df, "ticker", "left"
        )
    )
    has_stream = F.col("stream_id").isNotNull()
    report_problem_names(
        tickers_df.filter(~has_stream).select("ticker"),
        "Listed tickers without a stream",
        f"{store}/_reports",
        "tickers_without_stream",
    )

    message_store.recover()
    existing_df = message_store.read_near(tickers_df).transform(
        make_ticker_filter(tickers_df)
    )
    replies_df = read_replies(spark, feed, feed_format).withColumn(
        "ticker", F.lower("ticker")
    )
    inserted_df = store_replies(
        message_store,
        replies_df.transform(make_ticker_filter(tickers_df.filter(has_stream))),
    )

    def count_by_ticker(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("ticker").agg(F.count("*").alias(alias))

    resume_points_df = gaps.resume_points(
        gaps.timeline(existing_df.unionByName(inserted_df)),
        defaults.MINING_GAP_THRESHOLD,
    )
    resume_table = resume_points_table(spark, store)
    resume_table.upsert(
        tickers_df.join(count_by_ticker(existing_df, "stored_before"), "ticker", "left")
        .join(count_by_ticker(inserted_df, "added"), "ticker", "left")
        .join(resume_points_df, "ticker", "left")
        .fillna(0, ["stored_before", "added"])
    )
    return resume_table.read(matching=tickers_df.select("ticker"))


def backfill_feed(
    spark: SparkSession,
    pages: str,
    feed: str,
    store: str,
    history: str | None = None,
    feed_format: str = "json",
    calls: int = defaults.BACKFILL_CALLS,
) -> DataFrame:
    """Process the landed backfill runs for every ticker with a stream and return the call log.

    Each call's tagged messages are ingested up to the first duplicate. Pagination then skips to the
    ticker's resume point as of that call, just above the most recent unfilled gap. A run ends at
    its first empty page or after ``calls`` calls; later replies are not ingested.
    """
    message_store = MessageStore(spark, store, history)
    tickers_df = materialize(
        get_stream_ids(read_pages(spark, pages)).filter("has_stream").select("ticker")
    )
    replies_df = read_replies(spark, feed, feed_format).dropna(
        subset=["reply_id", "run_id"]
    )
    decoded_df = materialize(
        decode_replies(replies_df).transform(make_ticker_filter(tickers_df))
    )
    outcomes_df = materialize(
        compute_call_outcomes(decoded_df).dropDuplicates(["reply_id"])
    )
    calls_df = materialize(backfill.apply_call_budget(outcomes_df, calls))
    used_reply_ids_df = calls_df.filter(F.col("unused").isNull()).select("reply_id")
    processed_df = _store_until_duplicate(
        message_store, decoded_df.join(used_reply_ids_df, "reply_id", "left_semi")
    )

    early_stops_df = processed_df.filter("is_duplicate")
    resume_tickers_df = materialize(early_stops_df.select("ticker").distinct())
    stored_df = message_store.read_near(resume_tickers_df).transform(
        make_ticker_filter(resume_tickers_df)
    )
    inserted_df = processed_df.filter(~F.col("is_duplicate")).select(
        *MESSAGE_KEY, "reply_id"
    )
    # Only rows with a reply_id can come from these calls, so the rest skip the join and shuffle.
    timeline_df = gaps.timeline(stored_df, extra=["reply_id"])
    has_reply_id = F.col("reply_id").isNotNull()
    from_feed_df = (
        timeline_df.filter(has_reply_id)
        .drop("reply_id")
        .join(inserted_df, MESSAGE_KEY, "left")
    )
    timeline_df = timeline_df.filter(~has_reply_id).unionByName(from_feed_df)
    resume_points_df = with_resume_points_as_of(
        timeline_df, early_stops_df, defaults.MINING_GAP_THRESHOLD
    )
    return backfill.build_call_log(calls_df, processed_df, resume_points_df, calls)


def recover_from_users(
    spark: SparkSession,
    user_messages: str,
    catalogue: str,
    store: str,
    history: str | None = None,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Insert followed users' tagged messages under each known ticker they mention as a cashtag.

    Reads all user collections, or only those of ``users`` (case-insensitive), and returns the
    inserted rows. A ticker is known if it is in the catalogue or has stored messages.
    """
    message_store = MessageStore(spark, store, history)
    user_messages_df = read_user_messages(spark, user_messages)
    catalogue_df = read_catalogue(spark, catalogue)
    if users is not None:
        user_messages_df = user_messages_df.filter(
            F.col("author").isin([name.lower() for name in users])
        )
        known_users_df = inventory.get_known_names(
            user_messages_df, catalogue_df, inventory.USER_STORE
        )
        warn_about_unknown(users, known_users_df, "users")
    mentions_df = materialize(explode_cashtags(user_messages_df))
    message_store.recover()
    stored_df = message_store.read_near(mentions_df.select("ticker"))
    known_tickers_df = materialize(
        inventory.get_known_names(stored_df, catalogue_df, inventory.TICKER_STORE)
    )
    inserted_df = message_store.insert_absent(
        mentions_df.transform(make_ticker_filter(known_tickers_df))
    )
    return inserted_df.select(
        *MESSAGE_KEY, "author", "created_at", sentiment_class(), "body"
    )


def compact_store(
    spark: SparkSession, store: str, table_name: str | None = None
) -> DataFrame:
    """Compact the small files left by incremental loads and return all stored messages.

    Only partitions with too many files are rewritten, and they are validated against the original
    files before those move to ``_replaced``. Run this between loads, while no report is reading the
    store; downstream refresh jobs and streams are unaffected. If ``table_name`` is set, the store
    and its partitions are also registered in the session catalog for SQL queries.
    """
    message_store = MessageStore(spark, store)
    message_store.recover()
    log.info("Compacted %s from %d files to %d", store, *message_store.table.compact())
    if table_name:
        message_store.table.register(table_name)
    return message_store.read().select(
        "ingest_seq", *MESSAGE_KEY, "author", "created_at", sentiment_class(), "body"
    )
