"""Connected components of the ticker graph and the k-core of the author-ticker graph."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join, broadcast_if_small
from tickertone.operators.rows import explode_variants
from tickertone.sources.scratch import materialize


def contract(
    input_edges: DataFrame, max_links: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract the graph until at most ``max_links`` edges remain.

    ``input_edges`` has one column per endpoint and should be cheap to read. Returns the remaining
    edges and, for each pass, a table mapping every connected ``node`` to the one it merged ``into``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database Connected Component
    Analysis", 2020). Every node merges into the neighbour with the lowest hash. Each pass shrinks
    the graph by a constant fraction, so the number of passes is logarithmic even for long chains.
    """
    edges, merge_maps = input_edges.toDF("a", "b"), []
    while edges.count() > max_links:
        merge_maps.append(
            materialize(_find_min_neighbours(edges, seed=len(merge_maps)))
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]))
    return edges.toDF(*input_edges.columns), merge_maps


def find_connected_components(tickers: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ticker's connected component, named after its minimum ticker, and its size."""
    _, merge_maps = contract(
        materialize(edges.select("ticker_a", "ticker_b")), max_links=0
    )
    members = materialize(_resolve_merges(tickers, merge_maps))
    components = members.groupBy("node").agg(
        F.min("ticker").alias("group_name"), F.count("*").alias("group_size")
    )
    return members.join(prepare_for_skew_join(components), "node").drop("node")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("into"))
            for endpoint in "ab"
        )
    )
    return (
        edges.select(
            min_endpoint.alias("lower_end"), F.explode(F.array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min("lower_end")["into"].alias("into"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    return (
        edges.join(merge_map.toDF("a", "into_a"), "a")
        .join(merge_map.toDF("b", "into_b"), "b")
        .filter(F.col("into_a") != F.col("into_b"))
        .select(
            F.least("into_a", "into_b").alias("a"),
            F.greatest("into_a", "into_b").alias("b"),
        )
        .distinct()
    )


def _resolve_merges(tickers: DataFrame, merge_maps: list[DataFrame]) -> DataFrame:
    """Map each ticker to its representative node after applying all merges."""
    members = tickers.select("ticker", F.col("ticker").alias("node"))
    for merge_map in merge_maps:
        members = members.join(merge_map, "node", "left").select(
            "ticker", F.coalesce("into", "node").alias("node")
        )
    return members


def compute_k_core(author_tickers: DataFrame, min_links: int) -> DataFrame:
    """Return the nodes of the largest author-ticker subgraph with all degrees at least ``min_links``.

    Nodes below the threshold are pruned iteratively, reducing their neighbours' degrees. The edges
    are materialised once. Each iteration removes at least one node, so the loop terminates.
    """
    node_key = ["member_kind", "member_name"]
    edge_directions = (
        dict(
            zip(
                [*node_key, "other_kind", "other_name"],
                (F.lit(src), F.col(src), F.lit(dst), F.col(dst)),
            )
        )
        for src, dst in permutations(("author", "ticker"))
    )
    edges = materialize(explode_variants(author_tickers, [], edge_directions))
    degrees = materialize(edges.groupBy(*node_key).agg(F.count("*").alias("links")))
    is_low_degree = F.col("links") < min_links
    while not (
        pruned_nodes := degrees.filter(is_low_degree).select(*node_key)
    ).isEmpty():
        pruned_edges = edges.join(
            broadcast_if_small(pruned_nodes), node_key, "left_semi"
        )
        degree_decrements = (
            pruned_edges.groupBy("other_kind", "other_name")
            .count()
            .toDF(*node_key, "lost")
        )
        degrees = materialize(
            degrees.filter(~is_low_degree)
            .join(degree_decrements, node_key, "left")
            .select(*node_key, (F.col("links") - F.zeroifnull("lost")).alias("links"))
        )
    return degrees
