"""Pack tokenized documents tightly into fixed-length sequences, splitting only where necessary.

Pieces are randomly assigned to shards of a few thousand, so every shard follows the corpus's length
distribution. Each shard is packed by bin completion. Sharding costs about half a sequence per shard.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.llm import bin_completion, tokenizer
from tickertone.llm.workers import map_groups, with_text_results
from tickertone.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
PIECES_PER_SHARD = 4096
STEPS_PER_PIECE = 20

_MIN_STEPS = 20_000
_SEQUENCE_BITS = 32


def split_into_pieces(
    docs: DataFrame,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces that fit a sequence.

    Each piece has ``doc_id``, its index (``piece``), its token offset (``start``), its ``length``,
    and ``ids`` as little-endian uint32 values. Only documents longer than ``max_tokens`` are split,
    and only their first piece can be shorter than that. A null or empty text yields one piece
    containing just ``end_id``, and a very long text is tokenized in a single call. Duplicate rows
    and rows with duplicate or null ids each get their own pieces; the pass-through columns in
    ``carried`` can distinguish them. Empty input returns no pieces.
    """
    tokenizer_broadcast = tokenizer.share(docs.sparkSession, tokenizer_path)
    end_token = struct.pack("<I", end_id)
    max_bytes = max_tokens * tokenizer.ID_BYTES

    def tokenize_and_split(texts: Iterator[str]) -> Iterator[tuple]:
        encoder = tokenizer.load(tokenizer_broadcast.value)
        for text in texts:
            ids = encoder.encode(text) + end_token
            end_offsets = reversed(range(len(ids), 0, -max_bytes))
            yield (
                [
                    (max(end - max_bytes, 0), ids[max(end - max_bytes, 0) : end])
                    for end in end_offsets
                ],
            )

    schema = "pieces array<struct<first_byte: bigint, ids: binary>>"
    pieces = with_text_results(
        docs.select("doc_id", *carried, "text"), tokenize_and_split, schema
    )
    return pieces.select(
        "doc_id", *carried, F.posexplode("pieces").alias("piece", "cut")
    ).select(
        "doc_id",
        *carried,
        "piece",
        (F.col("cut.first_byte") / tokenizer.ID_BYTES).cast("bigint").alias("start"),
        (F.length("cut.ids") / tokenizer.ID_BYTES).cast("bigint").alias("length"),
        "cut.ids",
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id`` and ``offset``.

    Every row, including duplicates, is packed exactly once, and each sequence is filled contiguously
    from offset 0. A ``length`` outside 1 to ``max_tokens`` raises an error. ``steps_per_piece`` only
    limits the search for a better packing than best fit; all pieces are packed regardless. Ties in
    length are broken by input position, which is stable across task retries. Empty input returns
    no rows.
    """
    length = F.col("length")
    length_error = F.raise_error(F.lit(f"A piece must have 1 to {max_tokens} tokens."))
    # Materialized row ids spread even identical pieces across shards and are stable on task retry.
    numbered = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            F.when(length.between(1, max_tokens), length)
            .otherwise(length_error)
            .alias("length"),
            F.struct("*").alias("piece"),
        )
    )
    full_pieces = numbered.filter(length == max_tokens).withColumns(
        {"sequence_id": 2 * F.col("number"), "offset": F.lit(0).cast("bigint")}
    )
    short_pieces = numbered.filter(length < max_tokens)
    num_shards = max(1, math.ceil(short_pieces.count() / shard_pieces))
    short_pieces = short_pieces.withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(num_shards))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _placed(shard.sort_by("number"), max_tokens, steps_per_piece)

    schema = StructType(
        [*short_pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    packed = full_pieces.unionByName(
        map_groups(short_pieces, "shard", pack_shard, schema).drop("shard")
    )
    piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    return packed.select(
        piece.withField("offset", F.col("offset")).alias("row")
    ).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id`` with concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _placed(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Pack a shard into sequences with odd ids. Even ids are reserved for full-length pieces."""
    lengths = shard["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].append(row_index)
    bins = bin_completion.pack(
        lengths, capacity, _MIN_STEPS + steps_per_piece * len(lengths)
    )
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for bin_id, bin_lengths in enumerate(
        bins, start=shard["shard"][0].as_py() << _SEQUENCE_BITS
    ):
        offset = 0
        for length in bin_lengths:
            row_index = rows_by_length[length].pop()
            sequence_ids[row_index], offsets[row_index] = 2 * bin_id + 1, offset
            offset += length
    return shard.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
