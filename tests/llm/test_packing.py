"""Test bin completion against brute-force search, and check that packed sequences round-trip."""

import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.support import edge_case_rows, documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df
from tickertone.llm import bin_completion, packing, queries, tokenizer
from tickertone.llm.tables import Corpus

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer.get_default_path())


def brute_force_min_bins(sizes, capacity):
    packings = {()}
    for size in sizes:
        packings = {
            tuple(sorted([*bins[:i], size + sum(bins[i : i + 1]), *bins[i + 1 :]]))
            for bins in packings
            for i in range(len(bins) + 1)
            if size + sum(bins[i : i + 1]) <= capacity
        }
    return min(map(len, packings))


def expected_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        token_ids = [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for piece, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            yield doc_id, piece, start, end - start, struct.pack(
                f"<{end - start}I", *token_ids[start:end]
            )


def assert_contiguous_and_count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for row in packed_df.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


def test_bin_completion_is_optimal_on_small_inputs_and_can_beat_best_fit():
    rng, num_improved = random.Random(1), 0
    for _ in range(300):
        low, high = rng.choice([(4, 10), (3, 12), (1, 20)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = bin_completion.pack(sizes, 20, max_steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and all(
            sum(items) <= 20 for items in bins
        )
        assert (
            bin_completion.lower_bound(sizes, 20)
            <= len(bins)
            == brute_force_min_bins(sizes, 20)
        )
        num_improved += len(bins) < len(bin_completion.best_fit_decreasing(sizes, 20))
    assert num_improved >= 3


@pytest.mark.parametrize("max_steps", [0, 50, 5000])
def test_step_limited_search_packs_all_items(max_steps):
    sizes = random.Random(2).choices(range(200, 450), k=600)
    bins = bin_completion.pack(sizes, 1024, max_steps)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 1024
    assert len(bins) <= len(bin_completion.best_fit_decreasing(sizes, 1024)) - (
        max_steps == 5000
    )


def test_sample_corpus_packs_losslessly_with_high_fill_rate(spark, sample_data):
    pieces = list(expected_pieces(Corpus(spark, sample_data).documents.collect(), 1024))
    packed_df = queries.packed_pieces(spark, sample_data)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*row[:4], zlib.crc32(row[4])) for row in pieces],
    )
    assert (
        assert_contiguous_and_count_sequences(packed_df, 1024)
        <= 1.005 * sum(row[3] for row in pieces) / 1024
    )


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (9, " a" * 63)], []], ids=["awkward", "none"]
)
def test_sequences_unpack_to_original_documents(spark, rows):
    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(documents(spark, rows)), 2, max_tokens=64
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df), max_tokens=64, shard_pieces=4
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    assert assert_contiguous_and_count_sequences(packed_df, 64) == len(sequences)
    assert_rows_equal(packed_df.select(pieces_df.columns), expected_pieces(rows, 64))
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_identical_pieces_are_distributed_across_shards(spark):
    packed_df = packing.pack_pieces(
        make_df(spark, [(1,)] * 400, "length long"), shard_pieces=100
    )
    assert assert_contiguous_and_count_sequences(packed_df, 1024) == 4


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(PySparkException, match="1 to 1024"):
        packing.pack_pieces(make_df(spark, [(length,)], "length long"))
