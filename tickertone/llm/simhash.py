"""Near-duplicate detection with SimHash, using a range join on per-segment popcounts.

Each fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are the
segment popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints.

The range join uses grids of unit cells, each over about half of the axes. Points within distance
``r`` differ along at most ``r`` axes, and the ``2 ** (r + 1) - 1`` grids are chosen so that at
least one excludes all of those axes (the covering construction from Pagh, "Locality-sensitive
Hashing without False Negatives", 2016). Close points therefore always share a cell, so there are
no false negatives and no need to probe neighbouring cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.joins import (
    prepare_for_skew_join,
    broadcast_if_small,
    force_shuffle_join,
)
from tickertone.llm.components import EDGES_SCHEMA, UnionFind, with_components
from tickertone.llm.tables import document_key
from tickertone.llm.tiles import map_tiles, iter_candidate_pairs, assign_tiles
from tickertone.llm.workers import with_text_results
from tickertone.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SLICE_ROWS = 1024

_NUM_SEGMENTS = 32
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest id in the connected component. Null ids are ignored when choosing it, so it is null
    only if all ids in the component are null. Texts with no words are matched like any others, and
    duplicate rows are preserved. Long texts are hashed in full, in linear time. Empty input
    returns no rows.
    """
    grouped = _assign_components(docs, shingle_words, max_distance)
    return grouped.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the smallest id, nulls last.

    If the keys to drop are few enough to broadcast, the remaining texts are not shuffled.
    """
    rank = F.struct(F.col("key.doc_id").isNull(), "key")
    members = materialize(
        _assign_components(docs, shingle_words, max_distance).select("root", "key")
    )
    groups = members.groupBy("root").agg(
        F.min(rank)["key"].alias("kept"), F.count("*").alias("n")
    )
    duplicate_keys = materialize(
        force_shuffle_join(members)
        .join(prepare_for_skew_join(groups.filter("n > 1")), "root")
        .groupBy("key", (F.col("key") == F.col("kept")).alias("is_kept"))
        .count()
        .filter("NOT is_kept OR count > 1")
    )
    keyed = docs.select(
        document_key("text").alias("key"), F.struct("*").alias("document")
    )
    deduped = force_shuffle_join(keyed).join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    # Exact duplicates share a key, so the anti join drops every copy. Restore one per retained key.
    keys_to_restore = duplicate_keys.filter("is_kept")
    if not keys_to_restore.isEmpty():
        copies = force_shuffle_join(keyed).join(
            broadcast_if_small(keys_to_restore), "key", "left_semi"
        )
        deduped = deduped.union(copies.dropDuplicates(["key"]))
    return deduped.select("document.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Build edges between distinct fingerprints (``node``).

    The edges produce the same connected components as all pairs within ``max_distance`` would.
    """
    cells = (
        F.xxhash64(F.lit(grid_id), F.col("point").bitwiseAND(F.lit(axis_mask)))
        for grid_id, axis_mask in enumerate(_grid_axis_masks(max_distance))
    )
    points = fingerprints.select(
        "node", _segment_popcounts(F.col("node")).alias("point")
    )
    members = points.withColumn("bucket", F.explode(F.array(*cells)))
    return map_tiles(
        assign_tiles(members, slice_rows),
        partial(_link_close_fingerprints, max_distance),
        EDGES_SCHEMA,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashed = with_text_results(
        docs.select(document_key("text").alias("key"), "text"),
        lambda texts: ((simhash(text, shingle_words),) for text in texts),
        "node bigint",
    )
    members = materialize(hashed.drop("text"))
    nodes = materialize(
        members.groupBy("node").agg(F.min("key.doc_id").alias("first_id"))
    )
    components = with_components(nodes, build_fingerprint_edges(nodes, max_distance))
    grouped = force_shuffle_join(members).join(
        prepare_for_skew_join(components), "node"
    )
    return grouped.withColumnRenamed("node", "fingerprint")


def _segment_popcounts(fingerprint: Column) -> Column:
    """Encode segment popcounts in unary (00, 01, 11), so XOR popcount gives Manhattan distance."""
    low = fingerprint.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def _grid_axis_masks(max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the segments used as its axes.

    Grids and segments are labelled with non-zero vectors of ``max_distance + 1`` bits. A grid
    excludes the segments orthogonal to it, and for any ``max_distance`` segments, at least one grid
    is orthogonal to all of them.
    """
    grids = np.arange(1, 2 ** (max_distance + 1))
    is_axis = np.bitwise_count(grids[:, None] & np.resize(grids, _NUM_SEGMENTS)) & 1
    return np.packbits(is_axis.repeat(2, axis=1)).view(">i8").tolist()


def _link_close_fingerprints(
    max_distance: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    points, fingerprints = (
        batch[name].to_numpy().view(np.uint64) for name in ("point", "node")
    )
    union_find = UnionFind(batch["node"].to_numpy())
    for left, right in iter_candidate_pairs(batch):
        in_range = np.bitwise_count(points[left] ^ points[right]) <= max_distance
        left, right = left[in_range], right[in_range]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_find.join(left[is_match], right[is_match])
    yield union_find.links()
