"""Near-duplicate embedding detection by p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table quantizes
a few Gaussian projections into equal-width cells, and vectors that share all cells of any table are
verified by exact cosine similarity. Identical vectors are deduplicated before the search, as are
buckets that have the same members in several tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join
from tickertone.llm.components import UnionFind, with_components
from tickertone.llm.tiles import map_tiles, iter_candidate_pairs, assign_tiles
from tickertone.llm.workers import map_batches
from tickertone.sources.scratch import materialize

# Projection inputs are rounded to multiples of this step, so results are exact in any summation
# order and every machine assigns a vector to the same cells.
_QUANTIZATION_STEP = 2.0**-20

# Tiles with at least this many rows are compared by matrix multiplication rather than pair by pair.
_MATMUL_THRESHOLD_ROWS = 24


@dataclass(frozen=True)
class StableHashing:
    """The cosine similarity threshold and LSH parameters for finding near-duplicate pairs.

    ``miss_rate`` is the false negative rate at the threshold; more similar pairs are missed far
    less often. It determines the number of tables. ``cell_width`` is a multiple of the radius.
    """

    threshold: float = 0.98
    miss_rate: float = 0.001
    projections: int = 16
    cell_width: float = 7.5
    slice_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "The threshold and the miss rate must lie between 0 and 1."
            )

    @property
    def tables(self) -> int:
        width = self.cell_width
        boundary_prob = math.sqrt(2 / math.pi) * (1 - math.exp(-(width**2) / 2)) / width
        collision_prob = math.erf(width / math.sqrt(2)) - boundary_prob
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(collision_prob**self.projections))
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one hash key per unit vector and table, computed from its cell indices."""
        directions, offsets, multipliers = _generate_hash_tables(
            self, unit_vectors.shape[1]
        )
        width = self.cell_width * math.sqrt(2 - 2 * self.threshold)
        unit_vectors = _quantize(unit_vectors)
        cells = (
            np.floor(unit_vectors @ axes / width + offset)
            for axes, offset in zip(directions, offsets)
        )
        return np.column_stack(
            [table_cells.astype(np.int64) @ multipliers for table_cells in cells]
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, hashing: StableHashing = StableHashing()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` (direct neighbour count) and ``component_id``.

    Rows are linked only if they have the same non-null ``label``, the same ``embedding`` dimension,
    and a double-precision cosine similarity at or above the threshold. Null, empty and zero vectors
    are never linked, nor are those with a null or non-finite element. Duplicate rows link to each
    other. A connected component is identified by its smallest id, or null if all of its ids are
    null. Empty input returns no rows.
    """
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    keyed = materialize(
        vectors.select(
            "vec_id",
            "embedding",
            F.when(_is_linkable(), digest).alias("key"),
            F.xxhash64("label", F.size("embedding")).alias("scope"),
            F.monotonically_increasing_id().alias("node"),
        )
    )
    linkable = keyed.filter(F.col("key").isNotNull())
    # Represent each distinct vector by its first row. Grouping by digest avoids shuffling vectors.
    nodes = materialize(
        linkable.groupBy("key").agg(
            F.min("node").alias("node"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    edges = materialize(_find_neighbours(linkable, nodes, hashing))
    neighbour_counts = edges.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    components = with_components(nodes, edges.select("node", "other")).join(
        neighbour_counts, "node", "left"
    )
    return (
        keyed.select("vec_id", "key")
        .join(
            prepare_for_skew_join(
                components.select("key", "copies", "neighbours", "component_id")
            ),
            "key",
            "left",
        )
        .select(
            "vec_id",
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("neighbours")).alias(
                "n_links"
            ),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )


def _is_linkable() -> Column:
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    # NaN sorts above infinity. With no match, array_contains returns null if any element is null.
    is_finite = (max_value < math.inf) & ~F.array_contains("embedding", -math.inf)
    return F.col("label").isNotNull() & is_finite & ((min_value < 0) | (max_value > 0))


def _find_neighbours(
    vectors: DataFrame, nodes: DataFrame, hashing: StableHashing
) -> DataFrame:
    """Return ``(node, other)`` edges with partial counts of the rows linked to each node."""
    table_index = F.pmod("bucket", F.lit(hashing.tables))
    copy_counts = nodes.select("node", "copies")
    collisions = materialize(
        _find_bucket_collisions(vectors, hashing).join(copy_counts, "node")
    )
    members = materialize(
        _deduplicate_buckets(collisions, table_index).withColumn("table", table_index)
    )
    tiles = materialize(assign_tiles(members, hashing.slice_rows))
    # Join the embeddings last, so they are replicated only to the few remaining buckets.
    tile_vectors = tiles.join(vectors.select("node", "scope", "embedding"), "node")
    schema = "node bigint, other bigint, neighbours bigint"
    return map_tiles(tile_vectors, partial(_link_similar_vectors, hashing), schema)


def _find_bucket_collisions(vectors: DataFrame, hashing: StableHashing) -> DataFrame:
    """Return ``(node, bucket)`` rows for every bucket with more than one member.

    Members that collide within a batch already have ``shared_bucket`` set. Only the first uses the
    bucket as its partition key (``meeting``) to detect cross-batch collisions; the rest use their
    node id. This limits skew: a task gets at most one row per batch from even the largest bucket.
    """
    members = map_batches(
        vectors.select("node", "key", "scope", "embedding"),
        partial(_hash_batches, hashing),
        "node bigint, meeting bigint, shared_bucket bigint",
    )
    has_collision = F.count("*").over(Window.partitionBy("meeting")) > 1
    bucket = F.coalesce("shared_bucket", F.when(has_collision, F.col("meeting")))
    return members.select("node", bucket.alias("bucket")).dropna()


def _deduplicate_buckets(members: DataFrame, table_index: Column) -> DataFrame:
    """Deduplicate buckets by member set, keeping the earliest table's; the rest add no new pairs."""
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in range(2))
    )
    distinct_buckets = (
        members.groupBy("bucket")
        .agg(digest.alias("lineup"))
        .groupBy("lineup")
        .agg(F.min_by("bucket", table_index).alias("bucket"))
    )
    return members.join(distinct_buckets.select("bucket"), "bucket")


def _hash_batches(
    hashing: StableHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per node and table. A bucket id modulo the table count is its table index."""
    num_tables = hashing.tables
    for batch in batches:
        for rows, unit_vectors in _normalise_vectors(_deduplicate_batch(batch)):
            hashes = (
                hashing.keys(unit_vectors) ^ rows["scope"].to_numpy()[:, None]
            ) >> 1
            buckets = (hashes - hashes % num_tables + np.arange(num_tables)).ravel()
            nodes = rows["node"].to_numpy().repeat(num_tables)
            _, first_idx, sizes = np.unique(
                buckets, return_index=True, return_counts=True
            )
            partition_keys = nodes.copy()
            is_singleton = np.zeros(len(nodes), bool)
            partition_keys[first_idx], is_singleton[first_idx] = (
                buckets[first_idx],
                sizes == 1,
            )
            shared_buckets = pa.array(buckets, mask=is_singleton)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "meeting": partition_keys,
                    "shared_bucket": shared_buckets,
                }
            )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the row with the smallest node id for each key."""
    order = np.argsort(batch["node"].to_numpy())
    keys = np.column_stack(batch["key"].flatten())
    return batch.take(order[np.unique(keys[order], axis=0, return_index=True)[1]])


def _link_similar_vectors(
    hashing: StableHashing, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Link similar vectors in complete tiles. A pair counts only in its first colliding table."""
    for rows, unit_vectors in _normalise_vectors(batch):
        keys = hashing.keys(unit_vectors)
        scopes = rows["scope"].to_numpy()
        copy_counts = rows["copies"].to_numpy()
        union_find = UnionFind(rows["node"].to_numpy())
        neighbour_counts = np.zeros(len(union_find.nodes), np.int64)
        for left, right in _find_similar_pairs(
            rows, unit_vectors, keys, hashing.threshold
        ):
            same_scope = scopes[left] == scopes[right]
            left, right = left[same_scope], right[same_scope]
            union_find.join(left, right)
            np.add.at(neighbour_counts, union_find.places[left], copy_counts[right])
            np.add.at(neighbour_counts, union_find.places[right], copy_counts[left])
        edges = {
            "node": union_find.nodes,
            "other": union_find.roots(),
            "neighbours": neighbour_counts,
        }
        yield pa.record_batch(edges).filter(neighbour_counts > 0)


def _find_similar_pairs(
    rows: pa.RecordBatch, unit_vectors: np.ndarray, keys: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs that meet the threshold and do not collide in an earlier table."""
    tables = rows["table"].to_numpy()
    sides = rows["side"].to_numpy()
    _, starts, sizes = np.unique(
        rows["tile"].to_numpy(), return_index=True, return_counts=True
    )
    is_large = sizes >= _MATMUL_THRESHOLD_ROWS

    small_tile_idx = np.flatnonzero(~is_large.repeat(sizes))
    for left, right in iter_candidate_pairs(
        rows.select(["tile", "side"]).take(small_tile_idx)
    ):
        left = small_tile_idx[left]
        right = small_tile_idx[right]
        is_first_collision = (keys[left] == keys[right]).argmax(axis=1) == tables[left]
        left = left[is_first_collision]
        right = right[is_first_collision]
        is_match = (
            np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right]) >= threshold
        )
        yield left[is_match], right[is_match]

    for start, size in zip(starts[is_large], sizes[is_large]):
        tile = np.arange(start, start + size)
        left = tile[sides[tile] <= 0]
        right = tile[sides[tile] >= 0]
        is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if sides[start] == 0:
            is_match = np.triu(is_match, 1)
        for earlier_table in range(tables[start]):
            is_match &= keys[left, earlier_table, None] != keys[right, earlier_table]
            has_match = is_match.any(axis=1)
            left = left[has_match]
            is_match = is_match[has_match]
        left_idx, right_idx = is_match.nonzero()
        yield left[left_idx], right[right_idx]


def _normalise_vectors(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by embedding dimension and yield each group with its L2-normalised vectors."""
    lengths = batch["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = batch.filter(lengths == length)
        matrix = (
            rows["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def _generate_hash_tables(
    hashing: StableHashing, dimensions: int
) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(hashing.seed)
    directions = rng.standard_normal((hashing.tables, dimensions, hashing.projections))
    offsets = rng.random((hashing.tables, hashing.projections))
    return (
        _quantize(directions),
        offsets,
        rng.integers(2**63, size=hashing.projections) | 1,
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
