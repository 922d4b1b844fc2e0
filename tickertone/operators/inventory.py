"""Inventory of the ticker and user stores: collections, row counts and name list validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import strip
from tickertone.operators.ordering import with_rank

TICKER_STORE = "ticker"
USER_STORE = "user"

# The column that identifies a collection in each store.
NAME_COLUMN_BY_STORE = {TICKER_STORE: "ticker", USER_STORE: "author"}

# The only manually maintained list that contains users; all others contain tickers.
USER_LIST = "users"


def get_catalogued_names(catalogue: DataFrame, store_kind: str) -> DataFrame:
    """Return a store's catalogued collection names, aliased to that store's name column."""
    entries = catalogue.filter(F.col("store_kind") == store_kind)
    return entries.select(
        F.col("collection_name").alias(NAME_COLUMN_BY_STORE[store_kind])
    )


def get_known_names(
    messages: DataFrame, catalogue: DataFrame, store_kind: str
) -> DataFrame:
    """Return the distinct names of a store's collections that are catalogued or have messages."""
    return (
        messages.select(NAME_COLUMN_BY_STORE[store_kind])
        .union(get_catalogued_names(catalogue, store_kind))
        .distinct()
    )


def find_uncatalogued_tickers(downloads: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the tickers that have price bars but no catalogued collection."""
    priced_tickers = downloads.select(F.lower("ticker").alias("ticker")).distinct()
    return priced_tickers.join(
        get_catalogued_names(catalogue, TICKER_STORE), "ticker", "left_anti"
    )


def _with_listed_name(lines: DataFrame) -> DataFrame:
    normalised = lines.withColumn("listed_name", F.lower(strip(F.col("line_text"))))
    return normalised.filter(F.col("listed_name") != "")


def parse_name_list(lines: DataFrame, store_kind: str = TICKER_STORE) -> DataFrame:
    """Parse a name list into distinct, trimmed, lower-cased names, skipping blank lines."""
    names = _with_listed_name(lines).select(
        F.col("listed_name").alias(NAME_COLUMN_BY_STORE[store_kind])
    )
    return names.distinct()


def sizes(
    messages: DataFrame, store_kind: str, catalogue: DataFrame | None = None
) -> DataFrame:
    """Count rows per collection. If a catalogue is given, include empty collections as zero."""
    name_col = NAME_COLUMN_BY_STORE[store_kind]
    counts = messages.select(name_col, F.lit(1).alias("messages"))
    if catalogue is not None:
        counts = counts.unionByName(
            get_catalogued_names(catalogue, store_kind).withColumn("messages", F.lit(0))
        )
    return counts.groupBy(name_col).agg(F.sum("messages").alias("messages"))


def rank_by_size(collections: DataFrame, store_kind: str) -> DataFrame:
    """Rank collections by ascending size, breaking ties by name."""
    return with_rank(
        collections, [F.col("messages"), F.col(NAME_COLUMN_BY_STORE[store_kind])]
    )


def build_ticker_profiles(messages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each known ticker's message count, min and max id, and their raw ``created_at``."""
    return (
        messages.unionByName(
            get_catalogued_names(catalogue, TICKER_STORE), allowMissingColumns=True
        )
        .groupBy("ticker")
        .agg(
            F.count("id").alias("messages"),
            (F.count("id") == 0).alias("is_empty"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min_by("created_at", "id").alias("first_created_at"),
            F.max_by("created_at", "id").alias("last_created_at"),
        )
    )


def summarise_store(
    messages: DataFrame, store_kind: str, catalogue: DataFrame, large_threshold: int
) -> DataFrame:
    """Return a single row of totals for a store, all zero if the store is empty."""
    size = F.col("messages")
    distinct_id_count = messages.agg(F.count_distinct("id").alias("distinct_ids"))
    return (
        sizes(messages, store_kind, catalogue)
        .unionByName(distinct_id_count, allowMissingColumns=True)
        .agg(
            F.lit(store_kind).alias("store_kind"),
            F.count(size).alias("collections"),
            F.count_if(size == 0).alias("empty_collections"),
            F.count_if(size > large_threshold).alias("large_collections"),
            F.zeroifnull(F.sum(size)).alias("messages"),
            F.max("distinct_ids").alias("distinct_ids"),
            F.zeroifnull(F.max(size)).alias("largest_size"),
        )
    )


def validate_lists(
    lines: DataFrame,
    messages: DataFrame,
    user_messages: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Return the collection status (stored, empty or unknown) of each name on each list."""
    ticker_sizes, user_sizes = (
        sizes(store, kind, catalogue)
        .toDF("listed_name", "size")
        .withColumn("store_kind", F.lit(kind))
        for store, kind in ((messages, TICKER_STORE), (user_messages, USER_STORE))
    )
    store_kind = F.when(F.col("list_name") == USER_LIST, USER_STORE).otherwise(
        TICKER_STORE
    )
    size = F.col("size")
    status = F.when(size > 0, "stored").when(size == 0, "empty").otherwise("unknown")
    return (
        _with_listed_name(lines)
        .groupBy("list_name", "listed_name")
        .agg(F.count("*").alias("line_count"))
        .withColumn("store_kind", store_kind)
        .join(
            ticker_sizes.unionByName(user_sizes), ["store_kind", "listed_name"], "left"
        )
        .select(
            "list_name",
            "listed_name",
            "line_count",
            F.zeroifnull(size).alias("messages"),
            status.alias("status"),
        )
    )


def get_listed_user_sizes(users: DataFrame, user_messages: DataFrame) -> DataFrame:
    """Return the message count and a formatted report line for each listed user with messages."""
    report_line = F.concat(
        F.lit("User: "), "author", F.lit(", Count: "), F.col("messages").cast("string")
    )
    return (
        sizes(user_messages, USER_STORE)
        .join(users, "author")
        .select("author", "messages", report_line.alias("report_line"))
    )


def build_research_universe(
    catalogue: DataFrame,
    messages: DataFrame,
    watchers: DataFrame,
    price_days: DataFrame,
    message_threshold: int,
    watcher_threshold: int,
) -> DataFrame:
    """Flag each catalogued ticker as eligible if it exceeds both thresholds and has price data."""
    is_eligible = (
        (F.col("messages") > message_threshold)
        & (F.col("watchers") > watcher_threshold)
        & (F.col("price_days") > 0)
    )
    return (
        get_catalogued_names(catalogue, TICKER_STORE)
        .distinct()
        .join(sizes(messages, TICKER_STORE), "ticker", "left")
        .join(watchers.select("ticker", "watchers"), "ticker", "left")
        .join(
            price_days.groupBy("ticker").agg(F.count("*").alias("price_days")),
            "ticker",
            "left",
        )
        .fillna(0, ["messages", "price_days"])
        .withColumn("eligible", is_eligible.eqNullSafe(True))
    )
