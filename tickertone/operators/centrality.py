"""Weighted PageRank over the ticker co-mention graph.

A message that mentions few tickers is expanded into pairwise edges. One that mentions many is kept
as a single *clique* node through which rank flows. This is exact, and linear in the clique size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join, broadcast_if_small
from tickertone.operators.overlap import find_shared_items
from tickertone.sources.scratch import materialize

CLIQUE_SIZE_THRESHOLD = 32

_LARGEST_CLIQUE_COLUMNS = ["widest", "second_widest", "third_widest"]
_CONVERGENCE_CHECK_INTERVAL = 10
_NEGLIGIBLE_ERROR = 1e-24


def compute_centrality(
    messages: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    clique_size_threshold: int = CLIQUE_SIZE_THRESHOLD,
) -> DataFrame:
    """Compute each ticker's PageRank ``score``, to a relative ``tolerance``, and neighbour count."""
    mentions = find_shared_items(messages.select("ticker", F.col("id").alias("item")))
    is_large_clique = F.col("width") > clique_size_threshold
    pairwise_mentions = mentions.filter(~is_large_clique).select("item", "ticker")
    cliques = mentions.filter(is_large_clique)
    if cliques.isEmpty():
        cliques = None
    edges = materialize(
        pairwise_mentions.join(pairwise_mentions.toDF("item", "target"), "item")
        .filter(F.col("ticker") != F.col("target"))
        .groupBy("ticker", "target")
        .agg(F.count("*").alias("weight"))
    )
    weighted_degrees = mentions.groupBy("ticker").agg(
        F.sum(F.col("width") - 1).alias("strength")
    )
    ranks = _solve_pagerank(
        materialize(_build_transitions(weighted_degrees, edges, cliques)),
        cliques,
        damping,
        tolerance,
    )

    # Before normalisation, a ticker that can only be reached by a random jump has rank 1.
    tickers = materialize(
        messages.select("ticker")
        .distinct()
        .join(ranks.select("ticker", "rank"), "ticker", "left")
        .join(_count_neighbours(edges, cliques), "ticker", "left")
        .fillna({"rank": 1.0, "neighbours": 0})
    )
    total_rank = tickers.agg(F.sum("rank")).first()[0] or 1.0
    return tickers.select(
        "ticker", (F.col("rank") / total_rank).alias("score"), "neighbours"
    )


def _build_transitions(
    weighted_degrees: DataFrame, edges: DataFrame, cliques: DataFrame | None
) -> DataFrame:
    """Compute the fraction of its rank that each ticker sends to each target ticker or clique.

    A clique forwards its full inflow to every member, including the sender. A negative-weight
    self-loop cancels the sender's own contribution. Every ticker has a self-loop, possibly with
    zero weight.
    """
    self_target = F.col("ticker").alias("target")
    transitions = edges.unionByName(
        weighted_degrees.select("ticker", self_target, F.lit(0).alias("weight"))
    )
    transitions = transitions.withColumn("to_crowd", F.lit(False))
    if cliques is not None:
        transitions = transitions.union(
            cliques.select("ticker", self_target, F.lit(-1), F.lit(False))
        ).union(
            cliques.select(
                "ticker", F.col("item").cast("string"), F.lit(1), F.lit(True)
            )
        )
    return (
        transitions.groupBy("ticker", "target", "to_crowd")
        .agg(F.sum("weight").alias("weight"))
        .join(prepare_for_skew_join(weighted_degrees), "ticker")
        .selectExpr("ticker", "target", "to_crowd", "weight / strength AS share")
    )


def _solve_pagerank(
    transitions: DataFrame, cliques: DataFrame | None, damping: float, tolerance: float
) -> DataFrame:
    """Iterate ``rank = 1 + damping * inflow`` until no rank changes by more than the tolerance.

    Edges are symmetric, so the transition matrix has real eigenvalues and a fixed momentum can
    accelerate convergence (second-order Richardson iteration; Golub and Varga, 1961). This takes
    less than a third of the steps that plain iteration needs in the worst case.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    rank = F.col("rank")
    previous_rank = F.col("earlier")
    update_columns = [
        F.col("target").alias("ticker"),
        (
            previous_rank + momentum * (1 + damping * F.col("inflow") - previous_rank)
        ).alias("rank"),
        rank.alias("earlier"),
    ]
    initial_rank = F.lit(1 / (1 - damping))
    ranks = (
        transitions.select("ticker")
        .distinct()
        .withColumns({"rank": initial_rank, "earlier": initial_rank})
    )
    # Without a hint, Spark would rebroadcast the even smaller ranks table on every iteration.
    transitions = broadcast_if_small(transitions)
    cliques = None if cliques is None else broadcast_if_small(cliques)
    # Each iteration scales the error by sqrt(momentum - 1), until only rounding error remains.
    max_iterations = math.ceil(2 * math.log(_NEGLIGIBLE_ERROR) / math.log(momentum - 1))
    for _ in range(0, max_iterations, _CONVERGENCE_CHECK_INTERVAL):
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            ranks = _with_inflow(ranks, transitions, cliques).select(*update_columns)
        ranks = materialize(ranks)
        if ranks.filter(F.abs(rank - previous_rank) > tolerance * rank).isEmpty():
            break
    return ranks


def _with_inflow(
    ranks: DataFrame, transitions: DataFrame, cliques: DataFrame | None
) -> DataFrame:
    # Read each ticker's last two ranks from its self-loop to avoid a second join.
    self_loop_filter = "FILTER (WHERE ticker = target AND NOT to_crowd)"
    inflows = (
        transitions.join(ranks, "ticker")
        .groupBy("target", "to_crowd")
        .agg(
            F.expr("sum(rank * share) AS inflow"),
            F.expr(f"sum(rank) {self_loop_filter} AS rank"),
            F.expr(f"sum(earlier) {self_loop_filter} AS earlier"),
        )
    )
    if cliques is None:
        return inflows
    members = cliques.selectExpr(
        "string(item) AS target", "true AS to_crowd", "ticker AS member"
    )
    return (
        inflows.join(members, ["target", "to_crowd"], "left")
        .groupBy(F.coalesce("member", "target").alias("target"))
        .agg(*(F.sum(name).alias(name) for name in ("inflow", "rank", "earlier")))
    )


def _count_neighbours(edges: DataFrame, cliques: DataFrame | None) -> DataFrame:
    """Count each ticker's distinct neighbours without expanding cliques into pairs.

    Tickers with identical clique memberships form an equivalence class (the ``circle`` column).
    The union of a class's largest cliques is counted once for all classes that share them. Smaller
    cliques and direct edges contribute only the neighbours not already counted.
    """
    if cliques is None:
        return edges.groupBy("ticker").agg(F.count("*").alias("neighbours"))
    ticker_classes = materialize(_fingerprint_clique_memberships(cliques))
    memberships = materialize(
        cliques.join(ticker_classes, "ticker")
        .groupBy("circle", *_LARGEST_CLIQUE_COLUMNS, "item")
        .count()
    )
    clique_classes = memberships.select("item", F.col("circle").alias("other"), "count")

    def exclude_clique_members(
        neighbours: DataFrame, clique_columns: list[str]
    ) -> DataFrame:
        for name in clique_columns:
            members = clique_classes.withColumnRenamed("item", name)
            neighbours = neighbours.join(members, [name, "other"], "left_anti")
        return neighbours

    def count_per_ticker(neighbours: DataFrame, join_keys: list[str]) -> DataFrame:
        totals = neighbours.groupBy(*join_keys).agg(F.sum("count").alias("neighbours"))
        return ticker_classes.join(prepare_for_skew_join(totals), join_keys).select(
            "ticker", "neighbours"
        )

    partial_counts = [
        ticker_classes.select("ticker", (F.col("widest_width") - 1).alias("neighbours"))
    ]
    for depth, name in enumerate(_LARGEST_CLIQUE_COLUMNS[1:], start=1):
        join_keys = _LARGEST_CLIQUE_COLUMNS[: depth + 1]
        neighbours = (
            ticker_classes.select(*join_keys)
            .distinct()
            .join(clique_classes.withColumnRenamed("item", name), name)
        )
        partial_counts.append(
            count_per_ticker(
                exclude_clique_members(neighbours, _LARGEST_CLIQUE_COLUMNS[:depth]),
                join_keys,
            )
        )

    smaller_cliques = memberships.filter(
        ~F.col("item").isin(*map(F.col, _LARGEST_CLIQUE_COLUMNS))
    ).drop("count")
    uncounted_members = exclude_clique_members(
        smaller_cliques.drop("circle").distinct().join(clique_classes, "item"),
        _LARGEST_CLIQUE_COLUMNS,
    )
    extra_neighbours = materialize(
        smaller_cliques.join(uncounted_members, [*_LARGEST_CLIQUE_COLUMNS, "item"])
        .select("circle", "other", "count")
        .distinct()
    )
    direct_edges = edges.join(ticker_classes, "ticker", "left").join(
        ticker_classes.select("ticker", "circle").toDF("target", "other"),
        "target",
        "left",
    )
    uncounted_edges = exclude_clique_members(
        direct_edges, _LARGEST_CLIQUE_COLUMNS
    ).join(extra_neighbours, ["circle", "other"], "left_anti")
    partial_counts += [
        count_per_ticker(extra_neighbours, ["circle"]),
        uncounted_edges.select("ticker", F.lit(1)),
    ]
    by_ticker = reduce(DataFrame.union, partial_counts).groupBy("ticker")
    return by_ticker.agg(F.sum("neighbours").alias("neighbours"))


def _fingerprint_clique_memberships(cliques: DataFrame) -> DataFrame:
    """Return each ticker's largest cliques and ``circle``, a 128-bit hash of all its cliques."""
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
            for half in ("high", "low")
        )
    )
    largest_first = Window.partitionBy("ticker").orderBy(
        F.desc("width"), F.desc("item")
    )
    pivot_columns = (
        F.max(F.when(F.col("place") == size_rank, F.col("item"))).alias(name)
        for size_rank, name in enumerate(_LARGEST_CLIQUE_COLUMNS, start=1)
    )
    largest_cliques = (
        cliques.withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") <= len(_LARGEST_CLIQUE_COLUMNS))
        .groupBy("ticker")
        .agg(*pivot_columns, F.max("width").alias("widest_width"))
    )
    return (
        cliques.groupBy("ticker")
        .agg(fingerprint.alias("circle"))
        .join(largest_cliques, "ticker")
    )
