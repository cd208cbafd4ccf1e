"""Distributed connected components in a logarithmic number of iterations, with one shuffle per iteration.

Each node is hashed to a home partition, which receives all of its edges, runs union-find on them, and replaces them
with edges to the smallest node found so far. Iterations alternate between rewriting an edge in the home partition of
its smaller and its larger endpoint, as in the large-star and small-star operations of Kiveris et al. (2014). Each node
points to its component's smallest node in the same home partition, and only that local minimum points to the component
minimum (Park et al., 2016). This avoids skew by keeping a very large component spread across all partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import Columns, map_partitions, run_start_indices, splitmix64
from tidemark.llm.staging import stage
from tidemark.session import shuffle_partitions

_POINTER_SCHEMA = "node bigint, parent bigint, node_home int, parent_home int"
_LINKS_PER_CONTRACTION = 1_000_000


class UnionFind:
    """Vectorised union-find over 0 to `size` - 1. `root` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while (is_disjoint := self.root[a] != self.root[b]).any():
            a = self.root[a[is_disjoint]]
            b = self.root[b[is_disjoint]]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def connected_components(
    edges: DataFrame, links_per_home: int = 1_000_000
) -> DataFrame:
    """Return each `node` of an integer edge list with its `component`, the smallest node reachable from it.

    Self-loops and edges with a null endpoint are ignored. If `edges` comes from a shuffle, stage it first so that a
    retried task reads the rows in the same order. A task holds the edges of its home partitions in memory, so there is
    at least one home partition per `links_per_home` edges, even if the session has fewer shuffle partitions.
    """
    min_homes = math.ceil(edges.count() / links_per_home)
    homes = max(min_homes, shuffle_partitions(edges.sparkSession))
    valid_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("bigint(a) AS node", "bigint(b) AS parent")
    )
    pointers = map_partitions(
        valid_edges, partial(_contract_edges, homes=homes), _POINTER_SCHEMA
    )
    for owner in cycle(("parent", "node")):
        endpoint_home = F.explode(F.array_distinct(F.array("node_home", "parent_home")))
        keyed_edges = pointers.select("node", "parent", endpoint_home.alias("home"))
        shuffled = (
            keyed_edges.repartition(homes, "home")
            if min_homes > 1
            else keyed_edges.repartition("home")
        )
        update = partial(_update_parent_pointers, homes=homes, owner=owner)
        state = stage(
            map_partitions(
                shuffled,
                update,
                f"{_POINTER_SCHEMA}, component bigint, settled boolean",
            ),
            "components",
        )
        if state.filter("NOT settled").isEmpty():
            return state.filter("component IS NOT NULL").select("node", "component")
        pointers = state.filter("node != parent")


class _LocalGraph:
    """The subgraph held by one task. Nodes are indexed in ascending order, so a smaller index means a smaller id."""

    def __init__(self, edges: pa.Table, homes: int) -> None:
        endpoints = np.concatenate(
            (edges["node"].to_numpy(), edges["parent"].to_numpy())
        )
        self.nodes, indices = np.unique(endpoints, return_inverse=True)
        self.ends = dict(zip(("node", "parent"), indices.reshape(2, -1)))
        self.home = (splitmix64(self.nodes) % np.uint64(homes)).astype(np.int32)
        union_find = UnionFind(len(self.nodes))
        union_find.link(*self.ends.values())
        self.root = union_find.root

    def parents(self, indices: np.ndarray) -> np.ndarray:
        """Return the parent index of each node in `indices`, which must be sorted in ascending order.

        Within each component and home partition, nodes point to the local minimum, which in turn points to the root.
        """
        order = np.lexsort((self.home[indices], self.root[indices]))
        grouped = indices[order]
        local_min = np.empty_like(indices)
        local_min[order] = grouped[
            run_start_indices(self.root[grouped], self.home[grouped])
        ]
        return np.where(local_min == indices, self.root[indices], local_min)

    def pointers(self, indices: np.ndarray) -> Columns:
        parents = self.parents(indices)
        return (
            self.nodes[indices],
            self.nodes[parents],
            self.home[indices],
            self.home[parents],
        )


def _contract_edges(batches: Iterator[pa.RecordBatch], homes: int) -> Iterator[Columns]:
    """Contract edges to parent pointers before the first shuffle. This also spreads the edges of high-degree nodes."""
    for chunk in _chunk_batches(batches):
        graph = _LocalGraph(chunk, homes)
        yield graph.pointers(np.flatnonzero(graph.root != np.arange(len(graph.nodes))))


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_PER_CONTRACTION:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _update_parent_pointers(
    batches: Iterator[pa.RecordBatch], homes: int, owner: str
) -> Iterator[Columns]:
    """Yield updated pointers for local nodes and for the other endpoint of each edge whose `owner` endpoint is local.

    A node is local if this task holds its home partition. The task has converged (`settled`) if every component is
    either entirely local or has unchanged pointers. Once all tasks converge, no pointer chain is longer than two and
    every node's home partition has seen the smallest node of that node's component.
    """
    if not (non_empty_batches := list(filter(len, batches))):
        return
    edges = pa.Table.from_batches(non_empty_batches)
    graph = _LocalGraph(edges, homes)
    node, parent = graph.ends.values()
    is_local = np.isin(graph.home, edges["home"].unique().to_numpy())
    has_remote_nodes = np.isin(graph.root[node], graph.root[~is_local])
    parent_changed = graph.parents(np.arange(len(graph.nodes)))[node] != parent

    is_owned = is_local[graph.ends[owner]]
    indices = np.unique(
        np.concatenate((np.flatnonzero(is_local), node[is_owned], parent[is_owned]))
    )
    component = pa.array(graph.nodes[graph.root[indices]], mask=~is_local[indices])
    yield *graph.pointers(indices), component, np.full(
        len(indices), not (has_remote_nodes & parent_changed).any()
    )
