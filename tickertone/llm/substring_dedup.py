"""Removing passages that occurred earlier in the corpus, located by Aho-Corasick automata.

A *window* is a fixed number of consecutive words, and its *anchor* is the few words in it that have
the lowest hash. Neighbouring windows with the same anchor form a *stretch*. Documents are dealt
into shards of a few megabytes, in the only shuffle of their texts. Then:

1. Each stretch is matched with the first that has its wording, which settles copies of any length.
2. Equal windows have equal anchors. So only where an anchor has several wordings, the first
   occurrence of each is matched again, window by window.
3. Matches that continue each other are joined into *phrases*, whose words are fetched from their
   first occurrence.
4. Each shard compiles the phrases that concern it into an automaton, and streams all of its
   documents through that. Every occurrence after the first is removed.

Hashes only propose phrases; nothing is removed unless it equals earlier text byte for byte. No
automaton grows with the corpus, and however common a passage is, each shard reports it once. The
stretches of an anchor meet in one task, unless it is a stock phrase that stands in many wordings.
Those are spread by wording.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.workers import map_cogroups, map_groups

WINDOW_WORDS = 20
SHARD_BYTES = 2 * 2**20
AUTOMATON_BYTES = 2**20
MAX_HOT_ANCHORS = 10_000

_HOT_ANCHOR_VARIANTS = 16
_PHRASE_BITS = 7
_ROW_BYTES = 64
_MAX_DOC_ID = 2**63 - 1
_HASH_BASE = 0x9E3779B97F4A7C15
_PADDED_WORD_PATTERN = re.compile(rb"\s*\S+\s*")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# A word's place in the corpus is its shard's number followed by this many bits for its own.
_POSITION_BITS = 32
_PIECE_SCHEMA = "anchor bigint, wording bigint, rank bigint, place bigint, windows bigint, spacing bigint"
_PHRASE_SCHEMA = "rank bigint, source bigint, length bigint, phrase binary"
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, text binary
"""
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a window that also starts earlier in the corpus.

    Earlier means under a smaller ``doc_id``, or further up in the same text. Words lie between
    ASCII white space and are compared unchanged. Each input row gives ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` ranges of word numbers, and ``text`` without those words.

    A text that loses nothing stays as it is, null and empty ones too. A null id counts as the
    largest. Rows that tie on their id are taken in a fixed order, so of repeated rows exactly one
    keeps its words. A very long text is handled whole, in memory proportional to it. An empty table
    gives no rows, and other columns are ignored.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    shard_count = _compute_shard_count(docs, shard_bytes)
    shards = _assign_shards(docs, shard_count)

    def stretches_of(some: DataFrame) -> DataFrame:
        return map_groups(
            some,
            "shard",
            lambda own: _Shard(own, window_words).stretches(),
            _PIECE_SCHEMA,
        )

    def in_each_shard(step, rows: DataFrame, schema: str) -> DataFrame:
        def apply(texts: pa.Table, own_rows: pa.Table) -> pa.Table:
            return step(_Shard(texts, window_words), own_rows)

        return map_cogroups(shards, rows, "shard", apply, schema)

    is_stock = _build_hot_anchor_predicate(
        stretches_of(shards.filter(F.col("shard") < math.isqrt(shard_count)))
    )
    stretches = _with_first(stretches_of(shards), is_stock)
    # Branches that keep the same columns share one shuffle, so neither of these two drops any.
    variants = stretches.filter("varies AND first.place = place").select(
        _shard_from_position("place"), "*"
    )
    windows = _with_first(
        in_each_shard(_Shard.windows, variants, _PIECE_SCHEMA), is_stock
    )
    matches = _find_candidate_phrases(stretches.union(windows), window_words)
    wanted = (
        matches.select("rank", "source", "length")
        .distinct()
        .select(_shard_from_position("source"), "*")
    )
    phrases = matches.join(
        in_each_shard(_Shard.phrases, wanted, _PHRASE_SCHEMA), wanted.columns[1:]
    )
    return in_each_shard(_Shard.without_repeats, phrases, _RESULT_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def _compute_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    size = F.zeroifnull(F.octet_length("text")).cast("bigint") + _ROW_BYTES
    return math.ceil((docs.agg(F.sum(size)).first()[0] or 0) / shard_bytes)


def _assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shards are ranges of a row digest, so rows that tie keep their order under any number."""
    digest = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    return docs.select(
        F.shiftright(F.shiftright(digest, 32) * shards, 31).alias("shard"),
        digest.alias("digest"),
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("binary"),
    ).repartition("shard")


def _shard_from_position(place: str) -> Column:
    return F.shiftright(place, _POSITION_BITS).alias("shard")


def _build_hot_anchor_predicate(sample: DataFrame) -> Column:
    """Whether a piece's anchor is one of those with the most wordings in a sample of the shards.

    This decides only where pieces meet, never what is removed.
    """
    anchors = sample.groupBy("anchor").agg(
        F.count_distinct("wording").alias("wordings")
    )
    varied = anchors.filter(F.col("wordings") >= _HOT_ANCHOR_VARIANTS).orderBy(
        F.desc("wordings")
    )
    listed = ", ".join(f"{row.anchor}L" for row in varied.take(MAX_HOT_ANCHORS))
    return F.expr(f"anchor IN ({listed})") if listed else F.lit(False)


def _with_first(pieces: DataFrame, is_stock: Column) -> DataFrame:
    """Add where a piece's wording ``first`` occurs, and whether its anchor's wording ``varies``."""
    anchor = F.col("anchor")
    wording = F.col("wording")
    # Wordings fall, so the least row so far is the first of the current one. One pass does it all.
    in_order = Window.partitionBy(anchor).orderBy(wording.desc(), "rank", "place")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    similar = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    has_others = F.min(wording).over(similar) != F.max(wording).over(similar)
    # A stock anchor is known to vary, so each of its wordings can be an anchor of its own.
    spread = pieces.withColumn("anchor", F.when(is_stock, wording).otherwise(anchor))
    return spread.repartition(anchor).withColumns(
        {
            "first": F.min(F.struct(wording, "rank", "place")).over(so_far),
            "varies": has_others | (anchor == wording),
        }
    )


def _find_candidate_phrases(pieces: DataFrame, window_words: int) -> DataFrame:
    """For each shard, the ``source`` and ``length`` of the phrases that it must look for."""
    place = F.col("place")
    source = F.col("first.place")
    windows = F.col("windows")
    in_shard = Window.partitionBy("shard").orderBy(place, windows, source, "spacing")
    so_far = in_shard.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Pieces with equal spacing occur together throughout their shard, so one phrase finds them all.
    course = F.struct("spacing", source - place, F.shiftright(source, _PHRASE_BITS))
    adjoins = F.lag(place + windows).over(in_shard) == place
    continues = adjoins & (F.lag(course).over(in_shard) == course)
    return (
        pieces.filter((source != place) | (F.col("spacing") != 0))
        .select("*", _shard_from_position("place"))
        .withColumn("phrase_no", F.count_if(~continues.eqNullSafe(True)).over(so_far))
        .groupBy("shard", "phrase_no")
        .agg(
            F.min("first.rank").alias("rank"),
            F.min(source).alias("source"),
            (F.sum(windows) + window_words - 1).alias("length"),
        )
    )


class _Shard:
    """A shard's documents as one ``stream`` of words, in which ``at`` is a word's number.

    Each word has one of the ``spaces`` on either side, so that only whole words can match.
    """

    def __init__(self, docs: pa.Table, window_words: int) -> None:
        ranked = docs.append_column("rank", docs["doc_id"].fill_null(_MAX_DOC_ID))
        self.docs = ranked.sort_by([("rank", "ascending"), ("digest", "ascending")])
        self.origin = docs["shard"][0].as_py() << _POSITION_BITS
        self.window_words = window_words
        self.texts = self.docs["text"].to_pylist()
        self.stream, self.sizes = _build_word_stream(
            [text or b"" for text in self.texts]
        )
        self.spaces = np.flatnonzero(np.frombuffer(self.stream, np.uint8) == ord(" "))
        self.owners = np.repeat(np.arange(len(self.texts)), self.sizes)
        self.size = len(self.owners)
        self.ranks = self.docs["rank"].to_numpy()

    def stretches(self) -> pa.Table:
        """All stretches, as pieces."""
        return self._pieces(*self._stretches())

    def windows(self, chosen: pa.Table) -> pa.Table:
        """The single windows of the stretches that begin at the chosen places, as pieces."""
        anchors, at, windows = self._stretches()
        is_chosen = np.isin(at, chosen["place"].to_numpy() - self.origin)
        stretch = np.repeat(np.arange(len(at)), windows * is_chosen)
        at = at[stretch] + np.arange(len(stretch)) - np.searchsorted(stretch, stretch)
        return self._pieces(anchors[stretch], at, np.ones_like(at))

    def phrases(self, wanted: pa.Table) -> pa.Table:
        """The wanted ranges of words, spelled out."""
        at = wanted["source"].to_numpy() - self.origin
        length = wanted["length"].to_numpy()
        ranges = zip(self.spaces[at].tolist(), self.spaces[at + length].tolist())
        spelled = [self.stream[first : last + 1] for first, last in ranges]
        return wanted.drop_columns("shard").append_column(
            "phrase", pa.array(spelled, pa.binary())
        )

    def without_repeats(self, phrases: pa.Table) -> pa.Table:
        """Each document without the occurrences of phrases that come after their first."""
        edges = np.zeros(self.size + 1, np.int64)
        for start, end in self._later_occurrences(phrases):
            np.add.at(edges, start, 1)
            np.add.at(edges, end, -1)
        removed = np.split(edges.cumsum() > 0, np.cumsum(self.sizes))[:-1]
        spans, texts = zip(*map(_remove_words, self.texts, removed))
        return pa.table(
            {
                "doc_id": self.docs["doc_id"],
                "n_words": self.sizes,
                "n_removed": list(map(np.count_nonzero, removed)),
                "removed": pa.array(spans, _SPANS_TYPE),
                "text": pa.array(texts, pa.binary()),
            }
        )

    def _later_occurrences(
        self, phrases: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        stream = self.stream.decode("latin-1")
        # Of equal phrases an automaton reports the one added last, which must be the earliest.
        phrases = phrases.sort_by([("rank", "descending"), ("source", "descending")])
        for automaton in _build_automata(phrases["phrase"].to_pylist()):
            hits = np.fromiter(chain.from_iterable(automaton.iter(stream)), int)
            length, rank, source = (
                phrases[name].to_numpy()[hits[1::2]]
                for name in ("length", "rank", "source")
            )
            end = np.searchsorted(self.spaces, hits[::2])
            start, owner = end - length, self.owners[end - 1]
            loses_tie = source < self.origin + start
            is_later = np.where(
                rank == self.ranks[owner], loses_tie, rank < self.ranks[owner]
            )
            is_repeat = is_later & (self.owners[start] == owner)
            yield start[is_repeat], end[is_repeat]

    def _stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each stretch's anchor, first word and number of windows."""
        window = self.window_words
        anchor_words = math.ceil(0.4 * self.window_words)
        if self.size < window:
            return tuple(np.zeros((3, 0), np.int64))
        hashes = self._hash(np.arange(self.size - anchor_words + 1), anchor_words)
        at = np.flatnonzero(self.owners[: 1 - window] == self.owners[window - 1 :])
        chosen = (
            at
            + sliding_window_view(hashes, window - anchor_words + 1).argmin(axis=1)[at]
        )
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        return hashes[chosen[first]], at[first], np.diff(first, append=len(at))

    def _hash(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Polynomial hashes of ranges of words, which do not depend on where the ranges lie."""
        sums, unshifts = self._prefix_hashes
        return ((sums[at + length] - sums[at]) * unshifts[at]).view(np.int64)

    @cached_property
    def _prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        buffers = [None, pa.py_buffer(self.spaces), pa.py_buffer(self.stream)]
        words = pa.Array.from_buffers(
            pa.large_binary(), self.size, buffers
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)
        shifted = hashes[words.indices.to_numpy()] * _powers(_HASH_BASE, self.size)
        return np.insert(shifted.cumsum(), 0, 0), _powers(
            pow(_HASH_BASE, -1, 2**64), self.size
        )

    def _pieces(
        self, anchors: np.ndarray, at: np.ndarray, windows: np.ndarray
    ) -> pa.Table:
        """Each wording's first occurrence here.

        ``spacing`` is a hash of the distances to its other occurrences here, and 0 without any.
        """
        wordings, first, group, _ = np.unique_all(
            self._hash(at, windows + self.window_words - 1)
        )
        spacing = np.zeros(len(wordings), np.uint64)
        np.add.at(
            spacing, group, _powers(_HASH_BASE, self.size)[at - at[first][group]] - 1
        )
        pieces = {
            "anchor": anchors[first],
            "wording": wordings,
            "rank": self.ranks[self.owners[at[first]]],
            "place": self.origin + at[first],
            "windows": windows[first],
            "spacing": spacing.view(np.int64),
        }
        # In reading order, neighbouring rows are alike and compress well.
        return pa.table(pieces).take(first.argsort())


def _powers(base: int, count: int) -> np.ndarray:
    return np.insert(np.cumprod(np.full(count, base, np.uint64)), 0, 1)[:count]


def _build_word_stream(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The words of all texts between single spaces, and how many each text has."""
    joined = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_WHITESPACE_TO_SPACE), np.uint8
    )
    is_space = joined == ord(" ")
    follows_space = np.insert(is_space[:-1], 0, False)
    ends = np.cumsum([len(text) + 1 for text in texts])
    words_so_far = np.flatnonzero(follows_space & ~is_space).searchsorted(ends)
    return joined[~(follows_space & is_space)].tobytes(), np.diff(
        words_so_far, prepend=0
    )


def _build_automata(phrases: list[bytes]) -> Iterator[ahocorasick.Automaton]:
    """Automata of bounded size that together report each of the phrases by its number."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    size = 0
    for number, phrase in enumerate(phrases):
        automaton.add_word(phrase.decode("latin-1"), number)
        size += len(phrase)
        if size >= AUTOMATON_BYTES or number == len(phrases) - 1:
            automaton.make_automaton()
            yield automaton
            automaton.clear()
            size = 0


def _remove_words(
    text: bytes | None, is_removed: np.ndarray
) -> tuple[list[tuple], bytes | None]:
    """The ranges of removed words, and the text without them and the space after them."""
    if not is_removed.any():
        return [], text
    borders = np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist()
    kept = (
        b""
        if is_removed.all()
        else b"".join(compress(_PADDED_WORD_PATTERN.findall(text), ~is_removed))
    )
    return list(zip(borders[::2], borders[1::2])), kept
