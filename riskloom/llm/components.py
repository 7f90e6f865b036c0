"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.lookups import salted_join
from riskloom.session import materialize

LINKS_PER_TASK = 250_000


def find_local_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges' nodes and their roots. A root is its component's first node in an order drawn from ``seed``."""
    endpoints = np.concatenate([src, dst])
    mask, factor = np.random.default_rng(seed).integers(1 << 63, size=2)
    _, first_index, inverse = np.unique(
        (endpoints ^ mask) * (factor | 1), return_index=True, return_inverse=True
    )
    parent = np.arange(len(first_index))
    edges = inverse.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return endpoints[first_index], endpoints[first_index][parent]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``: longs) with its ``component``, a representative node id.

    Edges are range-partitioned evenly, which splits high-degree nodes and colocates small neighbourhoods. Each task
    contracts its partition to local roots. If a node has several roots, they are connected at the next level. A new
    random order at each level shrinks even a path graph by a constant fraction. Every level is checkpointed.
    """
    levels = []
    edges = materialize(edges.select("a", "b").distinct())
    while num_edges := edges.count():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        partitioned = symmetric_edges.repartitionByRange(
            math.ceil(num_edges / LINKS_PER_TASK), "a", "b"
        )
        roots = partitioned.mapInArrow(
            partial(_contract, seed=len(levels)), "node long, root long"
        )
        roots_by_node = roots.repartition("node").distinct()
        level = materialize(
            roots_by_node.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        levels.append(level.filter("root = component").drop("root"))
        edges = materialize(
            level.filter("root != component")
            .selectExpr("root AS a", "component AS b")
            .distinct()
        )

    labels = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        merged = salted_join(level, labels.toDF("component", "merged"), ["component"])
        labels = merged.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _contract(batches: Iterable[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(find_local_roots(edges["a"].to_numpy(), edges["b"].to_numpy(), seed)),
            ["node", "root"],
        )
