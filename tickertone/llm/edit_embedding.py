"""Document fingerprints that embed edit distance into Hamming distance.

The CGK embedding is a random walk over a text. Each step emits the current character, then advances
or stays based on a random bit indexed by the step and that character. All texts use the same random
bits, so walks misaligned by an edit tend to realign and emit the same output again (Chakraborty,
Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit Distance in the Low
Distance Regime", 2016).

A single walk over a whole text would stay misaligned after a few dozen edits, so many short walks
are used instead. Each starts at an *anchor*: the character n-gram, anywhere in the text, whose hash
is closest to that walk's target hash. A fingerprint holds one LSH *band* per walk, made of samples
of its output encoded as one hex digit each. Texts that match on a full band become candidate pairs
and are verified by edit distance. With 10% of the characters edited, 95% of pairs share a band.

Most candidates are chance collisions and are filtered out by their *outlines* before any text is
shuffled. An outline keeps two bits per character. The edit distance between outlines never exceeds
that between the texts, so the filter has no false negatives, while unrelated outlines differ by
half their length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.joins import (
    MAX_BROADCAST_ROWS,
    prepare_for_skew_join,
    broadcast_if_small,
)
from tickertone.llm.components import (
    EDGES_SCHEMA,
    find_component_roots,
    with_components,
)
from tickertone.llm.edit_distance import edit_distance
from tickertone.llm.tiles import map_tiles, iter_candidate_pairs, assign_tiles
from tickertone.llm.workers import map_cogroups, with_text_results
from tickertone.sources.scratch import materialize

# Fingerprints are only comparable if they were computed with the same parameters.
NUM_WALKS = 48
BAND_DIGITS = 10
MAX_ANCHOR_LENGTH = 8
STEPS_PER_ANCHOR_CHARACTER = 7
ALPHABET_SIZE = 251
SEED = 2016

# Buckets with more texts than this are split on additional bands.
BUCKET_SPLIT_THRESHOLD = 16
TEXTS_PER_SLICE = 512
# Approximate number of characters per lane (a group of pairs that are verified together).
LANE_CHARACTERS = 2**21

_FINGERPRINT_DIGITS = NUM_WALKS * BAND_DIGITS
_BAND_BYTES = BAND_DIGITS // 2
_MAX_WALK_STEPS = MAX_ANCHOR_LENGTH * STEPS_PER_ANCHOR_CHARACTER
_BANDS_PER_KEY = (1, 3, 9, NUM_WALKS)
_PAIR_OVERHEAD = 256
_PAIRS_SCHEMA = f"{EDGES_SCHEMA}, size int"
_TEXT_BATCH_SIZE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@dataclass(frozen=True)
class EditTolerance:
    """Maximum edit distance for near-duplicates, as a fraction (``share``) of the longer text."""

    share: float = 0.1

    def distance(self, left: str, right: str) -> int | None:
        """Return the exact edit distance, or None if it exceeds the tolerance."""
        return edit_distance(left, right, int(self.share * max(len(left), len(right))))


def with_fingerprint(
    df: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each full text, in roughly linear time in its length.

    Null and empty texts get an all-zero fingerprint. Duplicate rows get identical fingerprints.
    """
    return with_text_results(
        df, lambda texts: zip(compute_fingerprints(texts)), f"{name} string", [text]
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint samples: 1 for equal texts, ~0.15 by chance."""

    def add_mismatched_digits(acc: Column, bits: Column) -> Column:
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftright(bits, shift))
        return acc + F.bit_count(bits.bitwiseAND(int("1" * BAND_DIGITS, 16)))

    differences = F.zip_with(bands(left), bands(right), lambda a, b: a.bitwiseXOR(b))
    return (
        1
        - F.aggregate(differences, F.lit(0), add_mismatched_digits)
        / _FINGERPRINT_DIGITS
    )


def bands(fingerprint: Column) -> Column:
    """Split a fingerprint into an array of integer bands, one per walk."""

    def parse_band(start: Column) -> Column:
        return F.conv(_slice_fingerprint(fingerprint, start, BAND_DIGITS), 16, 10).cast(
            "bigint"
        )

    return F.transform(
        F.sequence(F.lit(0), F.lit(_FINGERPRINT_DIGITS - 1), F.lit(BAND_DIGITS)),
        parse_band,
    )


def _slice_fingerprint(fingerprint: Column, start: Column, count: int) -> Column:
    # Spark slices binary values by offset, but has to scan a string from the start.
    return F.substring(fingerprint.cast("binary"), start + 1, F.lit(count)).cast(
        "string"
    )


def with_comparison(
    pairs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Compare each ``text`` and ``fingerprint`` with ``other_text`` and ``other_fingerprint``.

    Adds ``likeness``, ``shared_bands`` and ``edits``. ``edits`` is the exact edit distance if the
    pair shares a band and is within the tolerance, and null otherwise. Null texts are treated as
    empty, and null fingerprints produce nulls.
    """
    fingerprints = F.col("fingerprint"), F.col("other_fingerprint")
    band_matches = F.zip_with(*map(bands, fingerprints), lambda a, b: a == b)
    scored_pairs = pairs.withColumns(
        {
            "likeness": likeness(*fingerprints),
            "shared_bands": F.size(F.array_remove(band_matches, False)),
        }
    )
    return _with_edit_distance(scored_pairs, F.col("shared_bands") > 0, tolerance)


def cluster_near_duplicates(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id``, ``fingerprint`` and ``class_id``.

    ``class_id`` is the smallest id in the row's connected component. An edge connects texts that
    share a bucket and are within the tolerance. There are no false positives, but recall drops as
    more positions are edited. Identical texts, including null and empty ones, share a cluster.
    Duplicate rows are preserved, and a cluster with only null ids gets a null ``class_id``.
    Verifying a very long pair costs O(length * allowed edits). Empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("digest")
    )
    fingerprinted = with_text_results(
        texts,
        lambda texts, outline_texts: zip(
            compute_fingerprints(texts), map(outline, outline_texts)
        ),
        "fingerprint string, outline binary",
        ["text", "text"],
    )
    # Fingerprints compress poorly, so pack two hex digits per byte for storage and shuffles.
    packed = fingerprinted.withColumn("fingerprint", F.unhex("fingerprint"))
    members = materialize(packed.withColumn("size", F.length("text")).drop("text"))
    nodes = materialize(
        members.groupBy("digest", "fingerprint", "outline", "size")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = _find_verified_edges(nodes, texts, tolerance)
    clusters = with_components(nodes, edges).select("digest", "component_id")
    return members.join(prepare_for_skew_join(clusters), "digest").select(
        "doc_id",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.col("component_id").alias("class_id"),
    )


def _with_edit_distance(
    pairs: DataFrame, is_candidate: Column, tolerance: EditTolerance
) -> DataFrame:
    candidate_cols = {
        f"_{name}_to_verify": F.when(is_candidate, F.col(name))
        for name in ("text", "other_text")
    }
    distances = with_text_results(
        pairs.withColumns(candidate_cols),
        lambda *texts: zip(map(tolerance.distance, *texts)),
        "edits int",
        list(candidate_cols),
    )
    return distances.withColumn("edits", F.when(is_candidate, F.col("edits"))).drop(
        *candidate_cols
    )


def _find_verified_edges(
    nodes: DataFrame, texts: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return enough edges to connect all texts that share a bucket and pass verification.

    Each text is first compared with the pivot it shares the most buckets with, which resolves a
    group of near-duplicates in linear time, and then with its remaining pivots. Finally, members
    still not connected to their pivot are compared with the rest of the bucket, in tiles. Pairs
    that are already connected are skipped.
    """
    verify = partial(_verify_pairs, nodes, texts, tolerance)
    buckets = _find_shared_buckets(nodes)
    size = F.col("size")
    other_size = F.col("other_size")
    pivot_pairs = materialize(
        buckets.filter(F.col("node") != F.col("other"))
        .filter(
            F.abs(size - other_size) <= tolerance.share * F.greatest(size, other_size)
        )
        .groupBy("node", "other", "size")
        .count()
    )
    top_pivot = F.min(F.struct(-F.col("count"), "other"))["other"].alias("other")
    top_pivot_pairs = pivot_pairs.groupBy("node", "size").agg(top_pivot)
    edges = verify(top_pivot_pairs)

    remaining_pairs = pivot_pairs.join(top_pivot_pairs, ["node", "other"], "left_anti")
    edges = edges.union(
        verify(_with_roots(remaining_pairs, edges).filter("root != other_root"))
    )

    members = _with_roots(buckets.filter("is_final"), edges).withColumn(
        "is_settled", F.col("root") == F.col("other_root")
    )
    members = materialize(
        members.select("bucket", "node", "size", "root", "is_settled")
    )
    tiles = assign_tiles(members, TEXTS_PER_SLICE, settled=F.col("is_settled"))
    tile_pairs = map_tiles(
        tiles, partial(_generate_unconnected_pairs, tolerance), _PAIRS_SCHEMA
    ).distinct()
    return edges.union(
        verify(tile_pairs.join(pivot_pairs, ["node", "other"], "left_anti"))
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's pivot (``other``).

    Boilerplate creates oversized buckets of unrelated texts. These are split on subsequent bands
    and on length ranges, as in an LSH forest (Bawa, Condie and Ganesan, 2005), until each
    sub-bucket is small or holds a single fingerprint. Such buckets are flagged ``is_final``.
    """
    band, levels = F.col("band"), []
    all_bands = F.sequence(F.lit(0), F.lit(NUM_WALKS - 1)).alias("bands")
    pending = nodes.select("node", "size", "fingerprint", all_bands)
    for num_bands in _BANDS_PER_KEY:
        samples = F.substring(
            "twice", band * _BAND_BYTES + 1, F.lit(num_bands * _BAND_BYTES)
        )
        length_range = F.floor(F.log1p("size") * (num_bands - 1) / 2 + band / NUM_WALKS)
        members = (
            pending.withColumn("twice", F.concat("fingerprint", "fingerprint"))
            .withColumn("band", F.explode("bands"))
            .select(
                "node",
                "size",
                band,
                F.xxhash64(band, samples, length_range).alias("bucket"),
            )
        )
        pivots = members.groupBy("bucket").agg(
            F.count("*").alias("members"),
            F.min("node").alias("other"),
            F.min_by("size", "node").alias("other_size"),
        )
        is_final = (F.col("members") <= BUCKET_SPLIT_THRESHOLD) | (
            num_bands == NUM_WALKS
        )
        shared_buckets = (
            pivots.filter("members > 1")
            .withColumn("is_final", is_final)
            .drop("members")
        )
        # Force a sort-merge join: Spark estimates one row per text instead of one per band on both
        # sides, and might otherwise broadcast one of them.
        levels.append(
            materialize(
                members.join(
                    prepare_for_skew_join(shared_buckets).hint("merge"), "bucket"
                )
            )
        )
        oversized = levels[-1].filter(~F.col("is_final"))
        if oversized.isEmpty():
            break
        bands_to_split = oversized.groupBy("node").agg(
            F.collect_list(band).alias("bands")
        )
        pending = materialize(pending.drop("bands").join(bands_to_split, "node"))
    return reduce(DataFrame.union, levels)


def _with_roots(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``other_root``, the connected component roots of both endpoints."""
    roots = materialize(find_component_roots(edges))
    return (
        pairs.join(roots, "node", "left")
        .join(roots.toDF("other", "other_root"), "other", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("other_root", F.coalesce("other_root", "other"))
    )


def _generate_unconnected_pairs(
    tolerance: EditTolerance, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    nodes, sizes, roots = (batch[name].to_numpy() for name in ("node", "size", "root"))
    pairs = [np.zeros((2, 0), np.int64)]
    for left, right in iter_candidate_pairs(batch):
        max_edits = tolerance.share * np.maximum(sizes[left], sizes[right])
        is_candidate = (roots[left] != roots[right]) & (
            abs(sizes[left] - sizes[right]) <= max_edits
        )
        pairs.append(np.stack([left[is_candidate], right[is_candidate]]))
    pair_indices = np.hstack(pairs)
    lower, higher = np.sort(nodes[pair_indices], axis=0)
    yield pa.record_batch(
        {"node": higher, "other": lower, "size": sizes[pair_indices].max(axis=0)}
    )


def _verify_pairs(
    nodes: DataFrame, texts: DataFrame, tolerance: EditTolerance, pairs: DataFrame
) -> DataFrame:
    """Return the pairs within the tolerance, prefiltering on outlines before shuffling any text."""
    pairs = materialize(pairs.select("node", "other", "size"))
    candidates = _close_pairs(
        pairs, nodes.select("node", "outline"), spelled_outline, tolerance
    )
    if candidates.isEmpty():
        return candidates.drop("size")
    endpoints = candidates.select(F.explode(F.array("node", "other")).alias("node"))
    candidate_nodes = materialize(
        nodes.select("digest", "node").join(endpoints, "node", "left_semi")
    )
    node_texts = texts.join(broadcast_if_small(candidate_nodes), "digest")
    contents = node_texts.select("node", F.col("text").cast("binary")).distinct()
    return _close_pairs(candidates, contents, bytes.decode, tolerance).drop("size")


def _close_pairs(
    pairs: DataFrame,
    contents: DataFrame,
    spell: Callable[[bytes], str],
    tolerance: EditTolerance,
) -> DataFrame:
    """Return the pairs whose contents, decoded with ``spell``, are near-duplicates.

    ``contents`` holds ``node`` and one binary column. Pairs are hash-partitioned evenly into lanes,
    even if they share a pivot. Each node's content is sent at most once per lane.
    """

    def verify_lane(lane_pairs: pa.Table, lane_contents: pa.Table) -> pa.Table:
        text_by_node = dict(
            zip(
                lane_contents["node"].to_pylist(),
                map(spell, lane_contents["content"].to_pylist()),
            )
        )
        pair_texts = (
            map(text_by_node.get, lane_pairs[endpoint].to_pylist())
            for endpoint in ("node", "other")
        )
        is_near_duplicate = [
            edits is not None for edits in map(tolerance.distance, *pair_texts)
        ]
        return lane_pairs.drop_columns("lane").filter(is_near_duplicate)

    count, total_size = pairs.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return pairs
    num_lanes = math.ceil((2 * total_size + count * _PAIR_OVERHEAD) / LANE_CHARACTERS)
    lane = F.pmod(F.xxhash64("node", "other"), F.lit(num_lanes))
    node_lanes = (
        pairs.select(lane, F.explode(F.array("node", "other")))
        .toDF("lane", "node")
        .distinct()
    )
    if 2 * count <= MAX_BROADCAST_ROWS:
        node_lanes = F.broadcast(node_lanes)
    contents_by_lane = contents.toDF("node", "content").join(node_lanes, "node")
    return materialize(
        map_cogroups(
            pairs.withColumn("lane", lane),
            contents_by_lane,
            "lane",
            verify_lane,
            _PAIRS_SCHEMA,
        )
    )


def compute_fingerprints(texts: Iterable[str]) -> list[str]:
    """Compute fingerprints, vectorizing the walks over batches of a few hundred texts."""
    _, advance_bits, digit_table = shared_randomness()
    walk_ids = np.arange(NUM_WALKS)
    text_iter = iter(texts)
    fingerprints = []
    while batch := list(islice(text_iter, _TEXT_BATCH_SIZE)):
        anchor_lengths, walk_inputs = map(
            np.array, zip(*map(_build_walk_inputs, batch))
        )
        positions = np.arange(0, walk_inputs.size, _MAX_WALK_STEPS).reshape(
            -1, NUM_WALKS
        )
        walk_outputs = np.empty((_MAX_WALK_STEPS, *positions.shape), np.uint8)
        for step in range(_MAX_WALK_STEPS):
            walk_outputs[step] = walk_inputs.take(positions)
            positions += advance_bits[step, walk_ids, walk_outputs[step]]
        sample_ids = np.arange(BAND_DIGITS)[:, None, None]
        sample_steps = (
            sample_ids + 1
        ) * STEPS_PER_ANCHOR_CHARACTER * anchor_lengths // BAND_DIGITS - 1
        sampled_digits = digit_table[
            sample_ids, walk_ids, np.take_along_axis(walk_outputs, sample_steps, axis=0)
        ]
        for text, hex_digits in zip(
            batch, _HEX_DIGITS[sampled_digits.transpose(1, 2, 0)]
        ):
            fingerprints.append(
                hex_digits.tobytes().decode() if text else "0" * _FINGERPRINT_DIGITS
            )
    return fingerprints


@cache
def shared_randomness() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the seeded random tables shared by all texts.

    These hold an anchor length jitter per walk, an advance bit per (step, walk, symbol) and a hex
    digit per (sample, walk, symbol).
    """
    rng = np.random.RandomState(SEED)
    return (
        rng.random_sample(NUM_WALKS),
        rng.randint(
            2, size=(_MAX_WALK_STEPS, NUM_WALKS, ALPHABET_SIZE), dtype=np.uint8
        ),
        rng.randint(16, size=(BAND_DIGITS, NUM_WALKS, ALPHABET_SIZE), dtype=np.uint8),
    )


def _build_walk_inputs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each walk's anchor length and the symbols starting at its anchor.

    Short texts have no long unedited substrings, so they use shorter anchors and walks. The length
    thresholds are jittered per walk, so texts of similar length agree on most anchor lengths.
    """
    circular_bytes = _to_circular_bytes(text)
    size = max(len(text), 1)
    anchor_lengths = np.clip(
        (np.log2(size) + shared_randomness()[0]).astype(int) - 1, 2, MAX_ANCHOR_LENGTH
    )
    target_hashes = np.arange(NUM_WALKS, dtype=np.uint64) * (2**64 // NUM_WALKS)
    starts = np.zeros(NUM_WALKS, int)
    for length in set(anchor_lengths.tolist()):
        sorted_hashes = np.sort(
            _hash_ngrams(circular_bytes, size, length) << 32
            | np.arange(size, dtype=np.uint64)
        )
        walk_mask = anchor_lengths == length
        starts[walk_mask] = (
            sorted_hashes[sorted_hashes.searchsorted(target_hashes[walk_mask]) % size]
            % 2**32
        )
    return (
        anchor_lengths,
        np.ndarray((size, _MAX_WALK_STEPS), np.uint8, circular_bytes, strides=(1, 1))[
            starts
        ],
    )


def outline(text: str) -> bytes:
    """Pack the two lowest bits of each character, followed by a set bit as a terminator."""
    characters = np.frombuffer(f"{text}\1".encode("utf-32-le"), np.uint8)[::4]
    return np.packbits(np.column_stack([characters & 2, characters & 1])).tobytes()


def spelled_outline(bits: bytes) -> str:
    """Decode an outline into a string of the digits 0 to 3."""
    high, low = np.unpackbits(np.frombuffer(bits, np.uint8)).reshape(-1, 2).T
    return (2 * high + low + ord("0")).tobytes().decode().rstrip("0")[:-1]


def _to_circular_bytes(text: str) -> bytes:
    """Encode the text as one byte per character, with wraparound padding for the longest walk."""
    code_points = np.frombuffer((text or "\0").encode("utf-32-le"), "<u4")
    symbols = (code_points % ALPHABET_SIZE).astype(np.uint8).tobytes()
    return symbols + (symbols[:_MAX_WALK_STEPS] * _MAX_WALK_STEPS)[:_MAX_WALK_STEPS]


def _hash_ngrams(circular_bytes: bytes, num_positions: int, length: int) -> np.ndarray:
    """Return a 32-bit hash of the n-gram of ``length`` symbols at each position."""
    hashes = (
        np.ndarray(num_positions, "<u8", circular_bytes, strides=1) & (256**length - 1)
    ) * _HASH_MULTIPLIER
    return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 32
