"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.randomness import random_bits
from chalkline.operators.joins import enrich
from chalkline.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, source: str, target: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every ``bigint`` ``node`` that has an edge to another node.

    A component's ID is the ID of an arbitrary member node. Each iteration range-partitions the
    edges into partitions of bounded size, so high-degree nodes are split across tasks and cause
    no skew. Each task computes its local components, every node is relabeled to the lowest-ranked
    node it was merged with, and the remaining edges between distinct nodes feed the next iteration.
    Ranks are re-randomized in each iteration, which shrinks even a long chain by a constant factor
    (randomized contraction; Bögeholz, Brand and Todor, 2020).
    """
    a, b = F.col("a"), F.col("b")
    graph = edges.select(F.col(source).alias("a"), F.col(target).alias("b"))
    mappings = []
    for iteration in itertools.count():
        graph = graph.filter(a != b).select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        )
        graph = materialize(graph.distinct())
        n_edges = graph.count()
        if n_edges == 0:
            break
        local_labels = (
            graph.repartitionByRange(math.ceil(n_edges / edges_per_task), a, b)
            .withColumns(
                {
                    "a_rank": random_bits(iteration, a),
                    "b_rank": random_bits(iteration, b),
                }
            )
            .mapInArrow(_merge_locally, "node bigint, component bigint, rank bigint")
        )
        if n_edges <= edges_per_task:
            # All remaining edges fit in one partition, so the labels cannot conflict and are final.
            mappings.append(materialize(local_labels.drop("rank")))
            break
        min_rank_labels = local_labels.groupBy("node").agg(
            F.min_by("component", "rank").alias("component")
        )
        mappings.append(materialize(min_rank_labels))
        graph = _relabel_nodes(
            _relabel_nodes(graph, "a", mappings[-1]), "b", mappings[-1]
        )

    components = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, in memory."""
    root = np.arange(n_nodes)
    while True:
        a, b = root[a], root[b]
        roots_differ = a != b
        if not roots_differ.any():
            return root
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    # The hash is one-to-one on 64-bit values, so a rank uniquely identifies its node.
    ranks, first_index, inverse = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    root = local_connected_components(len(ranks), *np.split(inverse, 2))
    nodes = endpoints[first_index]
    yield pa.record_batch(
        {"node": nodes, "component": nodes[root], "rank": ranks[root]}
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its mapped component; unmapped nodes are unchanged."""
    lookup = mapping.select("node", "component").toDF(column, "_to")
    joined = enrich(df, lookup, column, hot_keys=True)
    return joined.withColumn(column, F.coalesce("_to", column)).select(*df.columns)
