"""Exact set similarity join for tickers that share many items, such as message ids or authors.

A naive self-join on item is quadratic in the highest item frequency (``width``). Instead this uses
prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). If a
ticker must share n items with another, it can omit its n - 1 most frequent items (the suffix) and
still match on one of the rest (the prefix). Suffix items are only checked for candidate pairs.

Under a Jaccard threshold, the smaller ticker of a pair must share more of its items than the larger
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). So a
ticker's suffix is longer as the smaller side: 46% instead of 30% at a threshold of 0.3. Equal-sized
tickers are therefore joined on items common to all only if those items alone meet the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join
from tickertone.sources.scratch import materialize

# Approximate tickers per tile (salt bucket) when joining on a frequent prefix item.
TILE_TICKERS = 256

_PROFILE_COLUMNS = ("ticker", "is_smaller", "size", "widest_shown", "held_back")
_PAIR_COLUMNS = ("ticker_a", "ticker_b", "size_a", "size_b")


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum shared item count, Jaccard similarity and per-ticker set size for a pair."""

    shared: int = 1
    jaccard: Fraction = Fraction(0)
    size: int = 1

    def is_met(self, shared: Column, union_size: Column) -> Column:
        """Check overlap and Jaccard using integers, so rounding cannot drop a borderline pair."""
        return (shared >= self.shared) & (
            shared * self.jaccard.denominator >= union_size * self.jaccard.numerator
        )


def find_overlapping_pairs(
    members: DataFrame, item_col: str, threshold: OverlapThreshold
) -> DataFrame:
    """Return all ticker pairs that meet the threshold, with sizes, ``shared`` and ``jaccard``.

    ``members`` must be unique by ticker and ``item_col``, and should be cheap to re-read.
    """
    members = members.select("ticker", F.col(item_col).alias("item"))
    items = find_shared_items(members)
    return _find_qualifying_pairs(
        items, _build_width_histogram(members, items, threshold), threshold
    )


def find_connecting_pairs(
    members: DataFrame, item_col: str, threshold: OverlapThreshold
) -> DataFrame:
    """Return a subset of ``find_overlapping_pairs`` edges with the same connected components.

    Among tickers with identical frequent items, the smallest is the *leader*, and those that meet
    the threshold with it on these items alone are *followers*. Any ticker these items link to a
    follower is also linked to its leader. So followers omit frequent items from their prefix,
    which reduces a clique to a star.
    """
    members = members.select("ticker", F.col(item_col).alias("item"))
    items = find_shared_items(members)
    is_frequent = F.col("width") > TILE_TICKERS
    star_edges = materialize(
        _map_followers_to_leaders(members, items.filter(is_frequent), threshold)
    )
    pruned_histogram = (
        _build_width_histogram(members, items, threshold)
        .join(star_edges, "ticker", "left")
        .filter(F.col("leader").isNull() | ~is_frequent)
    )
    return (
        _find_qualifying_pairs(items, pruned_histogram, threshold)
        .select("ticker_a", "ticker_b")
        .union(star_edges)
    )


def find_shared_items(members: DataFrame) -> DataFrame:
    """Keep rows whose ``item`` belongs to multiple tickers, adding the ticker count as ``width``."""
    frequencies = (
        members.groupBy("item")
        .agg(F.count("*").alias("width"))
        .filter(F.col("width") > 1)
    )
    return materialize(members.join(prepare_for_skew_join(frequencies), "item"))


def _build_tiled_join_sides(
    a: DataFrame, b: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a salted join on ``item`` and ``tile`` that pairs an item's tickers.

    The columns in ``names`` get the suffixes ``_a`` and ``_b``. A frequent item spans many tiles.
    """
    num_tiles = F.ceil(F.col("width") / TILE_TICKERS)
    cols_a, cols_b = (
        [F.col(name).alias(f"{name}_{side}") for name in names] for side in "ab"
    )
    return (
        a.select(
            "item", F.pmod(F.xxhash64("ticker"), num_tiles).alias("tile"), *cols_a
        ),
        b.select(
            "item",
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
            *cols_b,
        ),
    )


def _find_qualifying_pairs(
    items: DataFrame, histogram: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return the pairs that meet the threshold and have their rarest shared item in both prefixes."""
    profiled_items = items.join(
        materialize(_build_prefix_profiles(histogram, threshold)), "ticker"
    )
    is_in_prefix = F.col("width") <= F.col("widest_shown")

    candidates = materialize(
        _generate_candidate_pairs(profiled_items.filter(is_in_prefix), threshold)
    )
    suffix_items = profiled_items.filter(~is_in_prefix).select(
        "ticker", "is_smaller", "item"
    )
    suffix_matches = (
        candidates.join(suffix_items, ["ticker", "is_smaller"])
        .join(
            items.select(F.col("ticker").alias("partner"), "item"), ["partner", "item"]
        )
        .select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
    )
    shared = F.col("shared")
    return (
        candidates.select(*_PAIR_COLUMNS, shared)
        .union(suffix_matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum(shared).alias("shared"))
        .filter(threshold.is_met(shared, _union_size(shared)))
        .withColumn("jaccard", shared / _union_size(shared))
    )


def _union_size(shared: Column) -> Column:
    return F.col("size_a") + F.col("size_b") - shared


def _get_eligible_set_sizes(
    members: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    sizes = members.groupBy("ticker").agg(F.count("*").alias("size"))
    return sizes.filter(F.col("size") >= threshold.size)


def _map_followers_to_leaders(
    members: DataFrame, frequent_items: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Map each follower ``ticker`` to its ``leader``."""
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2))
    )
    fingerprinted = (
        frequent_items.groupBy("ticker")
        .agg(F.count("*").alias("shared"), fingerprint.alias("lineup"))
        .join(_get_eligible_set_sizes(members, threshold), "ticker")
    )
    leaders = fingerprinted.groupBy("lineup").agg(
        F.min(F.struct("size", "ticker")).alias("smallest")
    )
    shared = F.col("shared")
    leader = F.col("smallest.ticker")
    union_size = F.col("size") + F.col("smallest.size") - shared
    return (
        fingerprinted.join(prepare_for_skew_join(leaders), "lineup")
        .filter((F.col("ticker") != leader) & threshold.is_met(shared, union_size))
        .select("ticker", leader.alias("leader"))
    )


def _build_width_histogram(
    members: DataFrame, items: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Count items per ticker and ``width``, adding a descending cumulative count and the set size."""
    most_frequent_first = Window.partitionBy("ticker").orderBy(F.desc("width"))
    return (
        items.groupBy("ticker", "width")
        .count()
        .withColumn("at_least_as_wide", F.sum("count").over(most_frequent_first))
        .join(_get_eligible_set_sizes(members, threshold), "ticker")
    )


def _build_prefix_profiles(
    histogram: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return the set size, maximum prefix item frequency and suffix length per ticker and side.

    Items of equal frequency join the suffix together. This needs only a histogram per ticker, not
    a sort of its items, and n rows have at most about sqrt(2n) distinct frequencies.
    """
    size = F.col("size")
    cumulative_count = F.col("at_least_as_wide")
    min_union_size = F.when(F.col("is_smaller"), 2 * size - cumulative_count).otherwise(
        size
    )
    return (
        histogram.withColumn("is_smaller", F.explode(F.lit([True, False])))
        .filter(threshold.is_met(cumulative_count, min_union_size))
        .groupBy("ticker", "is_smaller", "size")
        .agg(
            F.max("width").alias("widest_shown"),
            F.min(cumulative_count - F.col("count")).alias("held_back"),
        )
    )


def _generate_candidate_pairs(
    prefix_items: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return prefix-matched pairs that can still qualify, with their prefix overlap as ``shared``.

    Any other shared items are in the suffix of the side with the lower frequency cutoff. That side
    is returned as ``ticker`` and the other as ``partner``.
    """
    join_sides = prefix_items.filter("is_smaller"), prefix_items.filter(
        "NOT is_smaller"
    )
    salted, replicated = _build_tiled_join_sides(*join_sides, _PROFILE_COLUMNS)

    def build_side_structs(*names: str) -> list[Column]:
        return [
            F.struct(*(F.col(f"{name}_{side}").alias(name) for name in names))
            for side in "ab"
        ]

    def select_by_lower_cutoff(col_a: str, col_b: str) -> Column:
        a_has_lower_cutoff = F.col("widest_shown_a") <= F.col("widest_shown_b")
        return F.when(a_has_lower_cutoff, F.col(col_a)).otherwise(F.col(col_b))

    smaller, larger = build_side_structs("size", "ticker")
    canonical_pair = {
        "a": F.least(*build_side_structs("ticker", "size")),
        "b": F.greatest(*build_side_structs("ticker", "size")),
    }
    max_overlap = F.col("shared") + select_by_lower_cutoff("held_back_a", "held_back_b")
    return (
        salted.join(replicated, ["item", "tile"])
        .filter((smaller < larger) & threshold.is_met(F.col("size_a"), F.col("size_b")))
        .groupBy(*(f"{name}_{side}" for side in "ab" for name in _PROFILE_COLUMNS))
        .agg(F.count("*").alias("shared"))
        .filter(threshold.is_met(max_overlap, _union_size(max_overlap)))
        .select(
            *(
                canonical_pair[side][name].alias(f"{name}_{side}")
                for name in ("ticker", "size")
                for side in "ab"
            ),
            "shared",
            select_by_lower_cutoff("is_smaller_a", "is_smaller_b").alias("is_smaller"),
            select_by_lower_cutoff("ticker_a", "ticker_b").alias("ticker"),
            select_by_lower_cutoff("ticker_b", "ticker_a").alias("partner"),
        )
    )
