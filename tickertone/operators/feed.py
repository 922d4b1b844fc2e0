"""Parse raw feed replies into messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.payloads import payload_messages, rejection_reason
from tickertone.functions.times import truncate_to_hour
from tickertone.operators.messages import sentiment_class, filter_tagged
from tickertone.operators.ordering import BlockedOrder, get_id_block
from tickertone.operators.rows import with_costly
from tickertone.sources.scratch import materialize

# Reply ids are unique, so a block holds at most 2**14 replies of one run or ticker.
REPLY_BLOCK_BITS = 14

# The order in which messages were delivered.
DELIVERY_ORDER = ("reply_id", "pos")

# Output schema of get_rejected_replies.
REJECTED_REPLY_SCHEMA = """
    reply_id bigint, run_id bigint, ticker string, fetched_at timestamp_ntz, reason string,
    payload string
"""

# Output schema of compute_call_outcomes.
CALL_OUTCOME_SCHEMA = """
    reply_id bigint, run_id bigint, ticker string, max_id bigint, hour_start timestamp_ntz,
    status string, elements int, delivered int, tagged int, lowest_id bigint, next_max_id bigint
"""

_MESSAGE_FIELDS = ("author", "created_at", "sentiment", "body")


def _is_complete_record() -> Column:
    """Return a predicate that is false for truncated records or those missing a required field."""
    return F.expr(
        "reply_id IS NOT NULL AND ticker IS NOT NULL AND fetched_at IS NOT NULL"
    )


def decode_replies(replies: DataFrame) -> DataFrame:
    """Parse ``messages`` and lowercase the ticker, keeping the payload only for invalid replies."""
    messages = F.when(_is_complete_record(), payload_messages(F.col("payload")))
    return with_costly(replies, "messages", messages).withColumns(
        {
            "ticker": F.lower("ticker"),
            "payload": F.when(F.col("messages").isNull(), F.col("payload")),
        }
    )


def get_rejected_replies(decoded_replies: DataFrame) -> DataFrame:
    """Return distinct invalid replies with their rejection reason and raw payload."""
    reason = F.when(
        _is_complete_record(), rejection_reason(F.col("payload"))
    ).otherwise("torn_record")
    return (
        decoded_replies.filter(F.col("messages").isNull())
        .select(
            "reply_id",
            "run_id",
            "ticker",
            "fetched_at",
            reason.alias("reason"),
            "payload",
        )
        .distinct()
    )


def deduplicate_valid_replies(decoded_replies: DataFrame) -> DataFrame:
    """Return valid replies, deduplicated by ``reply_id``."""
    return decoded_replies.filter(F.col("messages").isNotNull()).dropDuplicates(
        ["reply_id"]
    )


def explode_deliveries(decoded_replies: DataFrame) -> DataFrame:
    """Return one row per message with a non-null id, with its original array index as ``pos``."""
    return (
        decoded_replies.select(
            "*", F.posexplode_outer("messages").alias("pos", "message")
        )
        .filter(F.col("message.id").isNotNull())
        .select(*DELIVERY_ORDER, "ticker", "max_id", "message.*")
    )


def filter_requested_range(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries within their call's ``max_id`` bound and flatten the sentiment tag."""
    return deliveries.filter(
        F.col("max_id").isNull() | (F.col("id") <= F.col("max_id"))
    ).select(
        "reply_id",
        "pos",
        "ticker",
        "id",
        "author",
        "created_at",
        sentiment_class(),
        "body",
    )


def get_storable_messages(deliveries: DataFrame) -> DataFrame:
    """Return the first tagged delivery per ticker and id, ready for the message store."""
    return (
        filter_tagged(deliveries)
        .groupBy("ticker", "id")
        .agg(F.min(F.struct(*DELIVERY_ORDER, *_MESSAGE_FIELDS)).alias("first"))
        .select("ticker", "id", "first.*")
    )


def compute_call_outcomes(decoded_replies: DataFrame) -> DataFrame:
    """Compute each call's status, message counts and next pagination cursor."""
    messages = F.col("messages")
    messages_with_id = F.filter(messages, lambda message: message["id"].isNotNull())
    tagged_messages = F.filter(
        messages_with_id, lambda message: message["sentiment"]["class"].isNotNull()
    )
    status = (
        F.when(messages.isNull(), "bad")
        .when(F.size(messages) == 0, "empty")
        .otherwise("ok")
    )
    return decoded_replies.select(
        "reply_id",
        "run_id",
        "ticker",
        "max_id",
        truncate_to_hour(F.col("fetched_at")).alias("hour_start"),
        status.alias("status"),
        F.array_size(messages).alias("elements"),
        F.zeroifnull(F.array_size(messages_with_id)).alias("delivered"),
        F.zeroifnull(F.array_size(tagged_messages)).alias("tagged"),
        F.array_min(messages["id"]).alias("lowest_id"),
        F.try_element_at(messages, F.lit(-1))["id"].alias("next_max_id"),
    )


def order_by_call(*partition_keys: str) -> BlockedOrder:
    """Return a blocked ordering that sorts replies in call order."""
    return BlockedOrder(
        partition_keys,
        F.col("reply_id"),
        get_id_block(F.col("reply_id"), REPLY_BLOCK_BITS),
    )


def check_cursor_continuity(replies: DataFrame) -> DataFrame:
    """Number each run's calls and flag whether each used the previous non-empty page's cursor."""
    calls = materialize(compute_call_outcomes(decode_replies(replies)).distinct())
    # Wrap the cursor in a struct to distinguish a null cursor from having no previous page.
    last_page = F.when(F.col("status") == "ok", F.struct("next_max_id"))
    cursor_matches = (F.col("max_id") == F.col("last_page.next_max_id")).eqNullSafe(
        True
    )
    return (
        order_by_call("run_id")
        .with_running(
            calls, totals={"call_no": F.lit(1)}, carried={"last_page": last_page}
        )
        .select(
            "reply_id",
            "run_id",
            "ticker",
            F.col("call_no").cast("int"),
            "status",
            "elements",
            "next_max_id",
            F.when(F.col("last_page").isNotNull(), cursor_matches).alias("continued"),
        )
    )


def compute_feed_health(call_outcomes: DataFrame) -> DataFrame:
    """Deduplicate call outcomes, then count calls, failures and messages per ticker and hour."""
    return (
        call_outcomes.distinct()
        .groupBy("ticker", "hour_start")
        .agg(
            F.count("*").alias("replies"),
            F.count_if(F.col("status") == "bad").alias("bad_replies"),
            F.count_if(F.col("status") == "empty").alias("empty_replies"),
            F.sum("delivered").alias("delivered"),
            F.sum("tagged").alias("tagged"),
            F.min("lowest_id").alias("lowest_id"),
        )
    )
