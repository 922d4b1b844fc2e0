"""The miner's stop rule: read each reply only up to its first duplicate message.

The rule is sequential, because the messages stored from a reply depend on earlier replies. Joins
can still resolve nearly all of it. Only ids that appear in multiple replies need a sequential scan,
which runs in parallel across bounded blocks of replies.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join
from tickertone.operators.feed import DELIVERY_ORDER, REPLY_BLOCK_BITS
from tickertone.operators.messages import filter_tagged
from tickertone.operators.ordering import get_id_block
from tickertone.sources.scratch import materialize
from tickertone.sources.tables import create_empty_df

_MESSAGE_KEY = ["ticker", "id"]
_BLOCK_KEY = ["ticker", "block"]


def read_until_duplicate(
    deliveries: DataFrame, stored: DataFrame, block_bits: int = REPLY_BLOCK_BITS
) -> DataFrame:
    """Return each reply's tagged deliveries up to and including its first duplicate.

    Each reply must appear in ``deliveries`` only once. ``is_duplicate`` flags the delivery at which
    a reply stops. All other rows should be stored.
    """
    truncated = materialize(
        _truncate_at_known_duplicate(filter_tagged(deliveries), stored)
    )
    candidates = truncated.filter(~F.col("is_duplicate")).select(
        *_MESSAGE_KEY,
        *DELIVERY_ORDER,
        get_id_block(F.col("reply_id"), block_bits).alias("block"),
    )
    is_cross_reply_duplicate = F.col("pos").eqNullSafe(F.col("stop"))
    return _truncate_at_stop(
        truncated.join(
            _find_cross_reply_duplicates(candidates).toDF("reply_id", "stop"),
            "reply_id",
            "left",
        ).withColumn("is_duplicate", F.col("is_duplicate") | is_cross_reply_duplicate)
    )


def _truncate_at_known_duplicate(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Truncate each reply at the first id that is already stored or repeats within the reply."""
    repeats_in_reply = F.col("pos") > F.min("pos").over(
        Window.partitionBy("reply_id", "id")
    )
    stop_pos = F.min(F.when(F.col("is_duplicate"), F.col("pos"))).over(
        Window.partitionBy("reply_id")
    )
    return _truncate_at_stop(
        deliveries.join(
            stored.select(*_MESSAGE_KEY, F.lit(True).alias("is_duplicate")),
            _MESSAGE_KEY,
            "left",
        )
        .repartition("reply_id")
        .withColumn(
            "is_duplicate", F.col("is_duplicate").isNotNull() | repeats_in_reply
        )
        .withColumn("stop", stop_pos)
    )


def _truncate_at_stop(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(
        F.col("stop").isNull() | (F.col("pos") <= F.col("stop"))
    ).drop("stop")


def _find_cross_reply_duplicates(candidates: DataFrame) -> DataFrame:
    """Find the positions where a reply stops because an earlier reply stored the same id.

    The first pass resolves each block independently. Later passes recompute only the blocks that
    contain an id whose claim by an earlier block has changed (a block claims an id by storing it
    first). A ticker's first block is correct after one pass and each further pass finalises at
    least one more, so the iteration converges to the exact result.
    """
    repeated_keys = (
        candidates.groupBy(*_MESSAGE_KEY)
        .agg(F.count("*").alias("offers"), F.max("block").alias("last_block"))
        .filter(F.col("offers") > 1)
    )
    conflicts = materialize(
        candidates.join(
            prepare_for_skew_join(repeated_keys.drop("offers")), _MESSAGE_KEY
        )
    )
    claims = create_empty_df(
        candidates.sparkSession, "ticker string, id bigint, claimed_in bigint"
    )
    resolved = materialize(_resolve_block_duplicates(conflicts, claims))
    while True:
        updated_claims = (
            resolved.filter(
                ~F.col("is_duplicate") & (F.col("block") < F.col("last_block"))
            )
            .groupBy(*_MESSAGE_KEY)
            .agg(F.min("block").alias("claimed_in"))
        )
        changed_claims = (
            claims.union(updated_claims)
            .groupBy(*claims.columns)
            .count()
            .filter("count = 1")
        )
        affected = conflicts.join(changed_claims, _MESSAGE_KEY).filter(
            F.col("claimed_in") < F.col("block")
        )
        stale_blocks = materialize(affected.select(*_BLOCK_KEY).distinct())
        if stale_blocks.isEmpty():
            return resolved.filter("is_duplicate").select(*DELIVERY_ORDER)
        claims = updated_claims
        recomputed = _resolve_block_duplicates(
            conflicts.join(stale_blocks, _BLOCK_KEY, "left_semi"), claims
        )
        resolved = materialize(
            resolved.join(stale_blocks, _BLOCK_KEY, "left_anti").unionByName(recomputed)
        )


def _resolve_block_duplicates(candidates: DataFrame, claims: DataFrame) -> DataFrame:
    """Apply the stop rule within each block and return the rows read, with ``is_duplicate`` set."""

    def scan_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in DELIVERY_ORDER])
        ids, id_indices = np.unique(block["id"].to_numpy(), return_inverse=True)
        is_stored = np.zeros(len(ids), bool)
        is_stored[id_indices[block["is_duplicate"].to_numpy()]] = True
        is_read, is_duplicate = np.zeros((2, len(block)), bool)
        _, reply_starts = np.unique(block["reply_id"].to_numpy(), return_index=True)
        for start, end in pairwise([*reply_starts, len(block)]):
            if len(
                duplicate_offsets := np.flatnonzero(is_stored[id_indices[start:end]])
            ):
                end = start + duplicate_offsets[0] + 1
                is_duplicate[end - 1] = True
            is_read[start:end] = is_stored[id_indices[start:end]] = True
        resolved = block.drop_columns("is_duplicate").append_column(
            "is_duplicate", [is_duplicate]
        )
        return resolved.filter(is_read)

    is_claimed = (
        (F.col("claimed_in") < F.col("block")).eqNullSafe(True).alias("is_duplicate")
    )
    flagged = candidates.join(claims, _MESSAGE_KEY, "left").select(
        *candidates.columns, is_claimed
    )
    # Set the partition count: cost scales with the number of blocks, but Spark sizes tasks by bytes.
    num_partitions = candidates.sparkSession.sparkContext.defaultParallelism
    return (
        flagged.repartition(num_partitions, *_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(scan_block, flagged.schema)
    )
