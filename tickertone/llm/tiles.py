"""Pairwise comparison within buckets, without loading a whole large bucket into one task.

Large buckets are split into slices, and each pair of slices forms a *tile*. Tiles are distributed
across the cluster, and candidate pairs are only materialized as index arrays inside a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join, force_shuffle_join
from tickertone.llm.workers import map_batches


def assign_tiles(
    members: DataFrame, slice_rows: int, settled: Column | None = None
) -> DataFrame:
    """Explode each ``node`` to one row per tile, replacing ``bucket`` with ``tile`` and ``side``.

    Singleton buckets are dropped, and members matching the ``settled`` predicate are not paired
    with each other. ``members`` is read twice.
    """
    settled = F.lit(False) if settled is None else settled
    open_slices = F.col("open_slices")
    settled_slices = F.col("settled_slices")
    slice_counts = (
        members.groupBy("bucket")
        .agg(F.count_if(~settled).alias("open"), F.count_if(settled).alias("settled"))
        .filter("open > 0 AND open + settled > 1")
        .select(
            "bucket",
            F.ceil(F.col("open") / slice_rows).alias("open_slices"),
            F.ceil(F.col("settled") / slice_rows).alias("settled_slices"),
        )
    )
    node_hash = F.xxhash64("node")
    other_slice = F.col("other_slice")
    node_slice = F.when(settled, open_slices + F.pmod(node_hash, settled_slices))
    node_slice = node_slice.otherwise(F.pmod(node_hash, open_slices))
    num_paired_slices = open_slices + F.when(settled, 0).otherwise(settled_slices)
    return (
        force_shuffle_join(members)
        .join(prepare_for_skew_join(slice_counts), "bucket")
        .withColumn(
            "other_slice", F.explode(F.sequence(F.lit(0), num_paired_slices - 1))
        )
        .withColumns(
            {
                "tile": F.xxhash64(
                    "bucket",
                    F.least(node_slice, other_slice),
                    F.greatest(node_slice, other_slice),
                ),
                "side": F.signum(node_slice - other_slice).cast("tinyint"),
            }
        )
        .drop("bucket", "open_slices", "settled_slices", "other_slice")
    )


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, with each tile's rows contiguous."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(batch)

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"), compare_batches, schema
    )


def iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs as left and right row index arrays, each no longer than the batch.

    Across all tiles, each pair in a bucket is yielded exactly once, unless both members matched
    the ``settled`` predicate in ``assign_tiles``.
    """
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    left = np.arange(len(batch))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - left - 1
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        left = left[remaining_in_tile[left] >= offset]
        paired_left = left[sides[left] + sides[left + offset] == 0]
        yield paired_left, paired_left + offset


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending
