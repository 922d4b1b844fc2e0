"""Connected components of a graph with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.joins import prepare_for_skew_join, force_shuffle_join
from tickertone.llm.workers import map_batches
from tickertone.operators.graph import contract
from tickertone.sources.scratch import materialize

EDGES_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 250_000


class UnionFind:
    """Disjoint sets of nodes, which track connectivity without storing the edges.

    Nodes are addressed by their index in the input array, which may contain duplicates.
    """

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes, self.places = np.unique(nodes, return_inverse=True)
        self._parents = np.arange(len(self.nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self.places[left]
        right = self.places[right]
        while len(left):
            left, right = self._find(left), self._find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def are_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._find(self.places[left]) != self._find(self.places[right])

    def roots(self) -> np.ndarray:
        """Return the root of each of ``nodes``, which is the smallest node in its set."""
        return self.nodes[self._find(np.arange(len(self.nodes)))]

    def links(self) -> pa.RecordBatch:
        """Return one edge from each non-root node to its root."""
        roots = self.roots()
        return pa.record_batch({"node": self.nodes, "other": roots}).filter(
            self.nodes != roots
        )

    def _find(self, indices: np.ndarray) -> np.ndarray:
        parents = self._parents
        while ((parent_indices := parents[indices]) != indices).any():
            parents[indices] = parents[parent_indices]
            indices = parents[indices]
        return indices


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected ``node`` to a ``root``, the representative node of its component.

    The graph is contracted until it has at most ``edges_per_task`` edges. A single task then
    resolves the remaining components in memory.
    """
    distinct_edges = materialize(
        edges.filter(F.col("node") != F.col("other")).distinct()
    )
    edges, merges = contract(distinct_edges, edges_per_task)
    roots = map_batches(
        edges.coalesce(1), _find_roots_in_memory, "node bigint, root bigint"
    )
    for merge in reversed(merges):
        roots = merge.join(roots.toDF("into", "root"), "into", "left").select(
            "node", F.coalesce("root", "into").alias("root")
        )
    return roots


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``, the smallest ``first_id`` among connected nodes."""
    first_ids = force_shuffle_join(nodes.select("node", "first_id"))
    connected = materialize(find_component_roots(edges).join(first_ids, "node"))
    component_ids = connected.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = force_shuffle_join(connected.drop("first_id")).join(
        prepare_for_skew_join(component_ids), "root"
    )
    return nodes.join(force_shuffle_join(labels), "node", "left").withColumns(
        {
            "root": F.coalesce("root", "node"),
            "component_id": F.coalesce("component_id", "first_id"),
        }
    )


def _find_roots_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    if endpoints:
        edges = np.hstack(endpoints)
        union_find = UnionFind(edges.ravel())
        union_find.join(*np.arange(edges.size).reshape(edges.shape))
        yield pa.record_batch({"node": union_find.nodes, "root": union_find.roots()})
