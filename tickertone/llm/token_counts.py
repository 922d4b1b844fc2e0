"""Exact token counts in one map-side pass, using a two-tier pre-token cache.

The first tier is a broadcast hash table of token counts for frequent pre-tokens, probed in batches.
Misses fall back to the second tier, a per-worker cache of BPE encodings. Pre-tokens are never
shuffled, and the cache contents only affect performance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickertone.llm import tokenizer
from tickertone.llm.workers import map_batches, with_text_results

TABLE_SLOTS = 1 << 19
SAMPLE_DOCUMENTS = 2_000

_SAMPLING_TASKS = 4
_MAX_CANDIDATES_PER_TASK = 100_000
_PROBE_BATCH_SIZE = 1 << 14
_LENGTH_MASK = np.uint64(0xFF)


@dataclass(frozen=True)
class LengthTable:
    """Hash table mapping pre-tokens to token counts, using eight bytes per slot.

    The low bits of a pre-token's 64-bit hash select the slot. The slot stores the hash with its
    lowest byte replaced by the count, so a hit still matches on all 64 bits.
    """

    slots: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, lengths: np.ndarray, size: int = TABLE_SLOTS
    ) -> LengthTable:
        """Build a table from entries in descending priority, keeping the first on a collision."""
        if size % 256:
            raise ValueError("The number of slots must be a multiple of 256.")
        fits_in_byte = lengths <= _LENGTH_MASK
        hashes = hashes[fits_in_byte]
        lengths = lengths[fits_in_byte].astype(np.uint64)
        slot_idx, first_idx = np.unique(hashes % np.uint64(size), return_index=True)
        slots = np.zeros(size, np.uint64)
        slots[slot_idx] = (hashes[first_idx] & ~_LENGTH_MASK) | lengths[first_idx]
        return cls(slots)

    def lengths(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        hashes = _hash_pre_tokens(pre_tokens)
        entries = self.slots[hashes % np.uint64(len(self.slots))]
        is_hit = (entries ^ hashes) <= _LENGTH_MASK
        return ((entries & _LENGTH_MASK) * is_hit).astype(np.int64)


def with_token_count(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, or 0 for null or empty text.

    BOS and EOS tokens are not added to the count. The 4 MiB broadcast table is built from a random
    sample of about ``sample_documents`` texts. All rows are preserved, including duplicates, and
    empty input returns no rows. Long texts are counted in full, in linear time.
    """
    spark = docs.sparkSession
    definition = tokenizer.share(spark, tokenizer_path)
    table = spark.sparkContext.broadcast(
        build_length_table(docs, definition, sample_documents)
    )

    def count_batch(texts: Iterator[str]) -> Iterable[tuple]:
        return zip(count_tokens(texts, table.value, tokenizer.load(definition.value)))

    return with_text_results(docs, count_batch, "n_tokens bigint")


def build_length_table(
    docs: DataFrame, definition: Broadcast[str], documents: int
) -> LengthTable:
    """Build a lookup table of the most frequent pre-tokens in a sample of documents.

    The sample is split across a few tasks, each of which returns a bounded list of candidates.
    """
    fraction = min(1.0, documents / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction, seed=0).repartition(_SAMPLING_TASKS)
    schema = "hash bigint, length int, occurrences bigint"
    candidates = map_batches(
        sample, partial(_collect_frequent_pre_tokens, definition), schema
    ).toArrow()
    totals = candidates.group_by(["hash", "length"]).aggregate([("occurrences", "sum")])
    ranked = totals.sort_by([("occurrences_sum", "descending")])
    return LengthTable.of(
        ranked["hash"].to_numpy().view(np.uint64), ranked["length"].to_numpy()
    )


def count_tokens(
    texts: Iterable[str], table: LengthTable, encoder: tokenizer.CachingTokenizer
) -> list[int]:
    """Return the token count of each text, batching table lookups across short texts."""
    totals, buffer, text_indices, offsets = [], [], [], []

    def flush() -> None:
        lengths = table.lengths(buffer)
        is_miss = lengths == 0
        encoded = map(encoder.encode_pre_token, compress(buffer, is_miss.tolist()))
        lengths[is_miss] = (
            np.fromiter(map(len, encoded), np.int64) // tokenizer.ID_BYTES
        )
        for text_idx, num_tokens in zip(
            text_indices, np.add.reduceat(lengths, offsets).tolist()
        ):
            totals[text_idx] += num_tokens
        del buffer[:], text_indices[:], offsets[:]

    for text_idx, text in enumerate(texts):
        totals.append(0)
        for chunk in filter(None, encoder.pre_tokens(text)):
            text_indices.append(text_idx)
            offsets.append(len(buffer))
            buffer += chunk
            if len(buffer) >= _PROBE_BATCH_SIZE:
                flush()
    if buffer:
        flush()
    return totals


def _collect_frequent_pre_tokens(
    definition: Broadcast[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.load(definition.value)
    counts = Counter()
    for text in (value.as_py() or "" for batch in batches for value in batch["text"]):
        for chunk in encoder.pre_tokens(text):
            counts.update(chunk)
            if len(counts) > 3 * _MAX_CANDIDATES_PER_TASK:
                counts = Counter(dict(counts.most_common(_MAX_CANDIDATES_PER_TASK)))
    if counts:
        pre_tokens, occurrences = zip(*counts.most_common(_MAX_CANDIDATES_PER_TASK))
        byte_lengths = np.fromiter(
            map(len, map(encoder.encode_pre_token, pre_tokens)), np.int32
        )
        yield pa.record_batch(
            {
                "hash": _hash_pre_tokens(pre_tokens).view(np.int64),
                "length": byte_lengths // tokenizer.ID_BYTES,
                "occurrences": occurrences,
            }
        )


def _hash_pre_tokens(pre_tokens: Sequence[str]) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, map(str.encode, pre_tokens))
    return np.fromiter(digests, np.uint64, len(pre_tokens))
