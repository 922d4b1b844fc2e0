"""Exact top-k search over bit-sliced Bloom signatures.

A document's *signature* is a Bloom filter of its terms, with one entry for each frequency level a
term reaches. Signatures of the same width are stored transposed, in blocks: a *slice* holds one
bit from every document in the block (Goodwin et al., "BitFunnel: Revisiting Signatures for
Search", 2017). ANDing a term's slices marks all documents that contain the term, plus a few false
positives. Weighted sums of these bitmaps therefore give an upper bound on every score.

A search first scores the documents with the highest upper bounds to get a lower bound on the k-th
best score. It then scores every document whose upper bound reaches that, so no result is missed.

Scores use integer BM25. Given ``N`` documents with ``L`` terms in total, a term with document
frequency ``df`` that occurs ``tf`` times in a document of ``n`` terms contributes::

    floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10**9 * tf div (1000 * tf + 8 * m))
    m = 10 + 90 * n * N div L
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join
from tickertone.llm.workers import map_batches, map_rows, with_text_results
from tickertone.sources.scratch import materialize
from tickertone.sources.tables import create_empty_df

DEFAULT_TOP_K = 10
QUERY_BLOCK_TERMS = 100_000

# BM25 parameters: k1 in tenths and b in hundredths.
TF_SATURATION = 8
LENGTH_NORM_PERCENT = 90

FREQUENCY_LEVELS = (1, 2, 3, 5, 9, 17, 33)
BITS_PER_ENTRY = 10
NUM_HASHES = 5

_MAX_BLOCK_BITS = 2**24
_MAX_BLOCK_DOCUMENTS = 4096
_TERM_BATCH_SIZE = 512
_PROBES_PER_RESULT = 3
_RESULT_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"
_BLOCK_SCHEMA = """
    keys array<bigint>, lengths array<bigint>, slices binary, terms array<string>,
    holders array<int>
"""
# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def extract_terms(text: str) -> list[bytes]:
    """Tokenize text into UTF-8 terms, lowercasing ASCII letters only."""
    return text.encode().translate(_TERM_TRANSLATION_TABLE).split()


@dataclass(frozen=True)
class TermScorer:
    """The BM25 term-frequency component, given the corpus's document and term counts."""

    documents: int
    terms: int

    def damping(self, length: int) -> int:
        relative_length = LENGTH_NORM_PERCENT * length * self.documents // self.terms
        return TF_SATURATION * (100 - LENGTH_NORM_PERCENT + relative_length)

    @staticmethod
    def gain(
        frequency: int | np.ndarray, damping: int | np.ndarray
    ) -> int | np.ndarray:
        return 10**9 * frequency // (1000 * frequency + damping)


@dataclass(frozen=True)
class SignatureIndex:
    """A corpus index with signature ``blocks`` for pruning and ``texts`` for exact scoring."""

    texts: DataFrame
    blocks: DataFrame
    scoring: TermScorer

    def search(
        self,
        items: DataFrame,
        top_k: int = DEFAULT_TOP_K,
        block_terms: int = QUERY_BLOCK_TERMS,
    ) -> DataFrame:
        """Return the ``rank``, ``doc_id`` and ``score`` of the ``top_k`` documents for each item.

        ``items`` has ``item_id`` and ``text`` columns. Query terms are deduplicated and only
        positive scores are returned, so null or empty text has no results. Ties are broken by
        ascending ``doc_id``, nulls last. Items with duplicate or null IDs are searched and ranked
        independently. Queries are broadcast in blocks of up to ``block_terms`` terms; a longer
        query gets its own block. Empty input returns no rows.
        """
        spark = items.sparkSession
        results = (
            self._search_block(ids, spark.sparkContext.broadcast(queries), top_k)
            for ids, queries in self._query_blocks(items, block_terms)
        )
        return reduce(DataFrame.union, results, create_empty_df(spark, _RESULT_SCHEMA))

    def bounds(
        self, queries: Broadcast, min_scores: dict[int, int], limit: int | None
    ) -> DataFrame:
        """Return the ``query`` index, document ``key`` and upper ``bound`` of each candidate.

        ``queries`` holds the term weights for each query. A bound must reach the query's entry in
        ``min_scores`` (default 1). ``limit``, if set, caps the candidates per query in each block.
        """
        scorer = self.scoring

        def compute_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, lengths, slices in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                keys, parts = keys.values.to_numpy(), []
                bounds = _score_upper_bounds(
                    queries.value, lengths.as_py(), slices.as_py(), scorer
                )
                for query, bound in enumerate(bounds):
                    indices = np.flatnonzero(bound >= min_scores.get(query, 1))
                    indices = indices[np.argsort(-bound[indices])[:limit]]
                    parts.append(
                        [np.full(len(indices), query), keys[indices], bound[indices]]
                    )
                yield pa.record_batch(list(np.hstack(parts)), ["query", "key", "bound"])

        signatures = self.blocks.select("keys", "lengths", "slices")
        return map_batches(
            signatures, compute_bounds, "query bigint, key bigint, bound bigint"
        )

    def _search_block(
        self, ids: list[int | None], queries: Broadcast, top_k: int
    ) -> DataFrame:
        n_probes = _PROBES_PER_RESULT * top_k
        candidates = _top_k_per_query(
            self.bounds(queries, {}, n_probes), n_probes, "bound", "key"
        )
        probed = _top_k_per_query(
            self._scores(candidates, queries), top_k, "score", "doc_id"
        )
        min_scores = {
            row.query: row.score
            for row in probed.filter(F.col("rank") == top_k).collect()
        }
        scores = self._scores(self.bounds(queries, min_scores, None), queries)
        id_lookup = pa.table(
            {"query": range(len(ids)), "item_id": pa.array(ids, pa.int64())}
        )
        return (
            _top_k_per_query(scores, top_k, "score", "doc_id")
            .join(F.broadcast(scores.sparkSession.createDataFrame(id_lookup)), "query")
            .select("item_id", "rank", "doc_id", "score")
        )

    def _scores(self, candidates: DataFrame, queries: Broadcast) -> DataFrame:
        """Compute exact scores for candidates, reading each text once for all of its queries."""
        scorer = self.scoring

        def score_rows(rows: Iterator[dict]) -> Iterator[tuple]:
            for row in rows:
                counts = Counter(extract_terms(row["text"] or ""))
                damping = scorer.damping(counts.total())
                for query in row["queries"]:
                    weights = queries.value[query]
                    shared = weights.keys() & counts.keys()
                    scores = (
                        weights[term] * scorer.gain(counts[term], damping)
                        for term in shared
                    )
                    yield query, row["doc_id"], sum(scores)

        doc_queries = materialize(
            candidates.groupBy("key").agg(F.collect_set("query").alias("queries"))
        )
        schema = "query bigint, doc_id bigint, score bigint"
        return map_rows(self.texts.join(doc_queries, "key"), score_rows, schema).filter(
            "score > 0"
        )

    def _query_blocks(
        self, items: DataFrame, block_terms: int
    ) -> Iterator[tuple[list, list]]:
        """Yield blocks of item IDs and term weights, skipping items that no document can match."""
        query_terms = materialize(
            with_text_results(
                items.select(
                    "item_id", "text", F.monotonically_increasing_id().alias("item")
                ),
                lambda texts: ((list(set(extract_terms(text))),) for text in texts),
                "terms array<string>",
            ).select("item", "item_id", F.explode("terms").alias("term"))
        )
        idf = F.ln((2.0 * self.scoring.documents + 2) / (2 * F.sum("holders") + 1))
        weights = (
            self.blocks.select(
                F.inline(F.arrays_zip("terms", "holders")).alias("term", "holders")
            )
            .join(query_terms, "term", "left_semi")
            .groupBy("term")
            .agg(F.floor(1000 * idf).alias("weight"))
        )
        weighted_items = (
            query_terms.join(
                prepare_for_skew_join(weights.filter("weight > 0")), "term"
            )
            .groupBy("item", "item_id")
            .agg(F.collect_list(F.struct("term", "weight")).alias("weights"))
        )
        ids, queries, n_terms = [], [], 0
        for item in weighted_items.toLocalIterator():
            if ids and n_terms + len(item.weights) > block_terms:
                yield ids, queries
                ids, queries, n_terms = [], [], 0
            ids.append(item.item_id)
            queries.append({term.encode(): weight for term, weight in item.weights})
            n_terms += len(item.weights)
        if ids:
            yield ids, queries


def build_index(docs: DataFrame) -> SignatureIndex:
    """Build a reusable index over the full ``text`` of every row, without a shuffle.

    Texts with no terms, including nulls, are excluded from corpus statistics and search results.
    Signatures grow with the text, so they stay selective for long documents. Duplicate rows and
    rows with a duplicate or null ``doc_id`` count as separate documents. An empty index returns no
    results. Other columns are ignored.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    blocks = materialize(
        map_rows(texts.drop("doc_id"), _build_blocks, _BLOCK_SCHEMA, results_at_once=1)
    )
    lengths = blocks.select(F.explode("lengths").alias("length"))
    n_docs, n_terms = lengths.agg(F.count("*"), F.sum("length")).first()
    return SignatureIndex(texts, blocks, TermScorer(n_docs, n_terms or 0))


@dataclass
class _BlockBuilder:
    """Accumulates documents with equal-width signatures, and each term's document frequency."""

    documents: list[tuple[int, int, np.ndarray]] = field(default_factory=list)
    holders: Counter = field(default_factory=Counter)

    def as_row(self) -> tuple:
        keys, lengths, signatures = zip(*self.documents)
        slices = np.packbits(np.unpackbits(np.stack(signatures), axis=1), axis=0).T
        return (
            keys,
            lengths,
            slices.tobytes(),
            list(self.holders),
            list(self.holders.values()),
        )


def _build_blocks(rows: Iterator[dict]) -> Iterator[tuple]:
    blocks_by_width = defaultdict(_BlockBuilder)
    for row in rows:
        if counts := Counter(extract_terms(row["text"] or "")):
            signature = _build_signature(counts)
            width = len(signature)
            block = blocks_by_width[width]
            block.documents.append((row["key"], counts.total(), np.packbits(signature)))
            block.holders.update(counts.keys())
            if len(block.documents) >= min(
                _MAX_BLOCK_BITS // width, _MAX_BLOCK_DOCUMENTS
            ):
                yield blocks_by_width.pop(width).as_row()
    yield from (block.as_row() for block in blocks_by_width.values())


def _build_signature(counts: Counter) -> np.ndarray:
    """Build a Bloom filter of (term, frequency level) pairs. Its width is a power of two."""
    frequencies = np.fromiter(counts.values(), np.int64, len(counts))
    levels, term_indices = np.nonzero(
        frequencies >= np.array(FREQUENCY_LEVELS)[:, None]
    )
    signature = np.zeros(1 << (len(term_indices) * BITS_PER_ENTRY).bit_length(), bool)
    signature[
        _bloom_bit_positions(_hash_terms(counts)[term_indices], levels, len(signature))
    ] = True
    return signature


def _hash_terms(terms: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)
    ).view(np.int64)


def _bloom_bit_positions(
    hashes: np.ndarray, levels: np.ndarray, width: int
) -> np.ndarray:
    """Map (term, level) pairs to bit positions by double hashing, stacked on a new first axis."""
    hash_indices = np.add.outer(np.arange(NUM_HASHES), levels * NUM_HASHES)
    return (hashes + hash_indices * (hashes >> 32 | 1)) & (width - 1)


def _score_upper_bounds(
    queries: list[dict[bytes, int]],
    lengths: list[int],
    block: bytes,
    scorer: TermScorer,
) -> Iterator[np.ndarray]:
    """For each query, yield an upper bound on the score of every document in the block."""
    n_docs = len(lengths)
    slices = np.frombuffer(block, np.uint8).reshape(-1, -(-n_docs // 8))
    # At each level, term frequency is below the next level and at most the document length.
    max_tf = np.array(
        [*(np.full(n_docs, next_tf - 1) for next_tf in FREQUENCY_LEVELS[1:]), lengths]
    )
    gains = scorer.gain(
        max_tf, np.array([scorer.damping(length) for length in lengths])
    )
    increments = np.diff(np.minimum(gains, gains[-1]), axis=0, prepend=0)
    for query in queries:
        hashes = _hash_terms(query)
        weights = np.fromiter(query.values(), np.int32)
        sums = np.zeros_like(increments)
        for start in range(0, len(query), _TERM_BATCH_SIZE):
            batch = slice(start, start + _TERM_BATCH_SIZE)
            sums += _sum_weights_by_level(slices, hashes[batch], weights[batch])[
                :, :n_docs
            ]
        yield (sums * increments).sum(axis=0)


def _sum_weights_by_level(
    slices: np.ndarray, hashes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum term weights by frequency level and document.

    A term is included if the Bloom filter matches it at that level and all lower levels, so the
    sums may include false positives.
    """
    sums = np.zeros((len(FREQUENCY_LEVELS), 8 * slices.shape[1]), np.int64)
    bitmaps = np.uint8(255)
    for level, level_sums in enumerate(sums):
        term_slices = slices[
            _bloom_bit_positions(hashes, np.array([level]), len(slices))
        ]
        bitmaps = bitmaps & np.bitwise_and.reduce(term_slices)
        has_match = bitmaps.any(axis=1)
        bitmaps = bitmaps[has_match]
        hashes = hashes[has_match]
        weights = weights[has_match]
        if not len(hashes):
            break
        level_sums += np.einsum("t,td->d", weights, np.unpackbits(bitmaps, axis=1))
    return sums


def _top_k_per_query(
    rows: DataFrame, k: int, score_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the top ``k`` rows per query with their ``rank``. Spark prunes before the shuffle."""
    window = Window.partitionBy("query").orderBy(
        F.desc(score_col), F.asc_nulls_last(tiebreak_col)
    )
    return rows.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
