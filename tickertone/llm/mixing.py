"""Mix sources to target weights by sampling blocks, using only built-in Spark functions.

1. Each source's documents are concatenated in random order and split into fixed-length blocks.
2. Each source gets enough draws to reach its target. Every draw is assigned to a random output
   shard, so per-shard counts are multinomial while the totals stay exact.
3. Each source's slots are numbered across the shards, and a pseudorandom permutation maps each
   number to a block index. Every pass over a source uses its own permutation, so blocks are sampled
   without replacement within a pass.
4. Slots are joined to blocks on the block index.

Only positions are shuffled until a caller requests text. Tokens are words delimited by ASCII
whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.joins import broadcast_if_small
from tickertone.llm.tables import document_key, deduplicate_by_key, unpack_with_text
from tickertone.operators.ordering import BlockedOrder, with_rank
from tickertone.operators.rows import with_costly
from tickertone.sources.scratch import materialize

WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
_SHUFFLE_ROUNDS = 48
_DRAWS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix.

    ``volume`` is the output word count as a multiple of the corpus word count. No word is sampled
    more than ``max_repeats`` times.
    """

    volume: float = 1.0
    max_repeats: int = 2
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: ``documents`` with their offsets, and the sampled spans (``stretches``)."""

    documents: DataFrame
    stretches: DataFrame

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).
        """
        join_keys = ["origin", "offset", "size"]
        sampled_counts = self.stretches.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(sampled_counts, join_keys, "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the sampled blocks: ``shard``, ``slot``, ``source``, ``n_words`` and ``text``.

        ``shard`` and ``slot`` define the training order. Null and empty texts are excluded, and
        each duplicate row contributes its own words.
        """
        passages = _with_passages(self.stretches, docs, "origin", "shard", "slot")
        sorted_passages = F.sort_array(F.collect_list(F.struct("offset", "passage")))
        return passages.groupBy("shard", "slot", "origin.source").agg(
            F.sum("length").alias("n_words"),
            F.array_join(sorted_passages["passage"], "\n").alias("text"),
        )

    def taken_documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix with the schema of ``docs``, one row per contiguous span in each pass.

        Fully sampled rows are unchanged. Otherwise the text is trimmed to the span and ``n_chars``,
        if present, is updated to match. Rows with null or empty text are never sampled, and
        duplicate rows are sampled separately.
        """
        pass_keys = ["key", "offset", "size", "pass"]
        pass_window = Window.partitionBy(*pass_keys).orderBy("start")
        merged_spans = (
            self.stretches.repartition("key", "offset")
            .withColumn(
                "skipped", F.expr("start + length") - F.sum("length").over(pass_window)
            )
            .groupBy(*pass_keys, "skipped")
            .agg(
                F.min("start").alias("start"),
                F.sum("length").cast("int").alias("length"),
            )
        )
        excerpt = F.when(F.col("length") < F.col("size"), F.col("passage"))
        return unpack_with_text(_with_passages(merged_spans, docs), excerpt)


def _with_passages(
    spans: DataFrame, docs: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each span with its ``document``, its ``length`` and its text as ``passage``."""
    size, text = F.col("size"), F.col("text")
    spans_by_doc = spans.groupBy("key", "offset", size).agg(
        F.collect_list(F.struct("start", "length", *passthrough_cols)).alias("parts"),
        (F.min("length") < size).alias("is_cut"),
    )

    def add_passage(span: Column) -> Column:
        excerpt = F.array_join(F.slice("words", span["start"] + 1, span["length"]), "")
        return span.withField(
            "passage", F.when(span["length"] < size, excerpt).otherwise(text)
        )

    joined = spans_by_doc.join(
        deduplicate_by_key(docs, _document_key()), "key"
    ).withColumn("text", F.col("document.text"))
    words = F.when(
        F.col("is_cut"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN + _WHITESPACE_PATTERN), 0),
    )
    # Spark's nested column pruning fails on an exploded struct alongside the ``document`` struct.
    passages = F.inline_outer(F.transform("parts", add_passage))
    return with_costly(joined, "words", words).select(
        "document", "offset", size, passages
    )


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key ``None`` matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative.")
    weight = F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ),
        F.lit(float(default)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""
    weight = F.lit(list(map(float, weights)))[
        ((F.col("rank_no") - 1) % len(weights)).cast("int")
    ]
    order = [F.col("source").asc_nulls_last()]
    return lambda sources: with_rank(sources, order).withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, config: MixConfig = MixConfig()
) -> MixPlan:
    """Deterministically plan which document spans fill each slot.

    The volume is allocated to sources by weight. Each target is capped at ``max_repeats`` times the
    source's size and the excess is redistributed. Each source contributes exactly its target,
    rounded to the nearest word.

    The null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled. Duplicate rows and rows with duplicate or null ids each count as a document. Rows are
    ordered by a hash of id, source and text, so only identical rows tie. A very long text spans
    many blocks, and a pass may sample only some of them. Empty input produces an empty mix.
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(
            _document_key().alias("key"),
            F.struct("source").alias("origin"),
            word_count.alias("size"),
        )
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_documents")
    )
    weighted = materialize(weight_fn(source_totals.select("*", "origin.source")))
    sources = broadcast_if_small(_with_targets(weighted, config))
    documents = materialize(
        _with_word_offsets(doc_sizes.join(sources, "origin"), config.seed)
    )
    return MixPlan(
        documents,
        _stretches(documents, _assign_slots(sources, config), config.block_words),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(value: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), size) - value, size)
        should_swap = F.xxhash64(key, round_index, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _document_key() -> Column:
    return document_key("text", "source")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, redistributing the excess from capped sources."""
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_repeats
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        num_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * config.volume
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(cap, weight * words_per_weight).alias("target")
    return sources.select("origin", "source_size", "source_documents", target)


def _with_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding each document in its source.

    The running sum over a source's n documents is computed in sqrt(n) groups of sqrt(n), so a
    skewed source does not overload a single task.
    """
    sort_key = F.xxhash64("key", F.lit(seed))
    random_order = BlockedOrder(
        ["origin"], sort_key, F.pmod(sort_key, F.ceil(F.sqrt("source_documents")))
    )
    return random_order.with_running(documents, {"offset": F.col("size")}).withColumn(
        "offset", F.col("offset") - F.col("size")
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a source ``block`` and a word count (``words``) to each ``slot`` of each ``shard``.

    A source's final block may be partial, in which case it comes last in every pass. The source's
    last draw is truncated at its target.
    """
    block_words = config.block_words
    source_size = F.col("source_size")
    draw = F.col("draw")
    quotas = (
        sources.select(
            "origin", "source_size", F.rint("target").cast("bigint").alias("wanted")
        )
        .filter(F.col("wanted") > 0)
        .withColumn("blocks", F.ceil(source_size / block_words))
        .withColumn(
            "draws",
            F.expr("wanted div source_size * blocks")
            + F.ceil(F.col("wanted") % source_size / block_words),
        )
    )
    index = draw % F.col("blocks")
    full_blocks = F.floor(source_size / block_words)
    permutation_key = F.xxhash64("origin", "pass", F.lit(config.seed))
    permuted_index = permute_index(index, F.col("full_blocks"), F.col("key"))
    words_in_pass = F.least(source_size, F.col("wanted") - F.col("pass") * source_size)
    shard_window = Window.partitionBy("shard").orderBy(F.xxhash64("key", "draw"))
    return (
        _allocate_draws_to_shards(quotas, config)
        .join(quotas, "origin")
        .transform(_repartition_across_tasks, "shard")
        .withColumn("pass", F.expr("draw div blocks"))
        .withColumns({"key": permutation_key, "full_blocks": full_blocks})
        .transform(
            with_costly,
            "block",
            F.when(index < full_blocks, permuted_index).otherwise(index),
        )
        .select(
            "origin",
            "pass",
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "block",
            F.least(F.lit(block_words), words_in_pass - index * block_words).alias(
                "words"
            ),
        )
    )


def _allocate_draws_to_shards(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Sample each source's draw count per shard, then number its draws in shard order."""
    num_shards = max(
        1, math.ceil((quotas.agg(F.sum("draws")).first()[0] or 0) / config.shard_blocks)
    )
    first, last = F.col("first"), F.col("draws") - 1
    shard = F.pmod(F.xxhash64("origin", "lot", F.lit(config.seed)), F.lit(num_shards))
    shard_counts = materialize(
        quotas.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last, F.lit(_DRAWS_PER_ROW)))
        )
        .transform(_repartition_across_tasks, "origin", "first")
        .withColumn(
            "lot",
            F.explode(F.sequence(first, F.least(first + _DRAWS_PER_ROW - 1, last))),
        )
        .groupBy("origin", shard.alias("shard"))
        .count()
    )
    shard_order = BlockedOrder(
        ["origin"], F.col("shard"), F.floor(F.col("shard") / math.isqrt(num_shards))
    )
    running_count = F.col("through")
    return shard_order.with_running(shard_counts, {"through": F.col("count")}).select(
        "origin",
        "shard",
        F.explode(F.sequence(running_count - F.col("count"), running_count - 1)).alias(
            "draw"
        ),
    )


def _repartition_across_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce small but expensive rows."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _stretches(documents: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Return the span of each document that overlaps a slot: ``start`` and ``length`` in words."""
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    blocks = F.sequence(
        F.floor(doc_start / block_words), F.floor((doc_end - 1) / block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + F.col("words"))
    return (
        documents.filter(F.col("size") > 0)
        .select("key", "origin", "offset", "size", F.explode(blocks).alias("block"))
        .join(slots, ["origin", "block"])
        .withColumns(
            {
                "start": (span_start - doc_start).cast("int"),
                "length": (span_end - span_start).cast("int"),
            }
        )
        .filter(F.col("length") > 0)
        .drop("block", "words")
    )
