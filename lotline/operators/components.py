"""Connected components by randomised contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration merges every node
into the lowest-hash node reachable within any single batch of edges, shrinking the graph by at least a constant factor.
Long chains converge in a logarithmic number of iterations, and no iteration collects all neighbours of a high-degree
node, or an entire component, into one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.lookup import Lookup
from lotline.runtime import (
    materialize,
    materialize_with_metrics,
    register_modules_by_value,
)

# Target edges per task. The task count drops as the graph shrinks, down to a minimum of one per core.
_EDGES_PER_TASK = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a representative node, its ``component``. Ignores self-loops."""
    register_modules_by_value(__name__)
    parent_mappings: list[DataFrame] = []
    current_edges, n_edges = _materialize_edges(_deduplicate_and_sort_edges(edges))
    while n_edges:
        n_tasks = max(
            n_edges // _EDGES_PER_TASK,
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        parents = Lookup.build(
            _choose_parents(current_edges, seed=len(parent_mappings)).coalesce(n_tasks),
            "node",
        )
        parent_mappings.append(parents.table)
        source_relabelled = parents.join(
            current_edges.toDF("node", "b"), "inner"
        ).selectExpr("parent AS a", "b AS node")
        edges = parents.join(
            source_relabelled, "inner", key_source=current_edges.toDF("a", "node")
        ).selectExpr("a", "parent AS b")
        current_edges, n_edges = _materialize_edges(
            _deduplicate_and_sort_edges(edges).coalesce(n_tasks)
        )

    labels = (parent_mappings.pop() if parent_mappings else current_edges).toDF(
        "node", "component"
    )
    for parent_mapping in reversed(parent_mappings):
        labelled = Lookup.build(labels.toDF("parent", "component"), "parent").join(
            parent_mapping
        )
        labels = materialize(
            labelled.selectExpr("node", "coalesce(component, parent) AS component")
        )
    return labels


def _deduplicate_and_sort_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, then sort by node so most small components fall in one batch."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .orderBy("a", "b")
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(edges, n_edges=F.count("*"))
    return materialized, metrics["n_edges"]


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"hash_{endpoint}")
            for endpoint in "ab"
        ),
    )
    candidates = hashed.mapInArrow(
        _propose_parents,
        hashed.select("a", "hash_b", "b").toDF("node", "hash", "parent").schema,
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("hash", "parent"))["parent"].alias("parent")
    )


def _propose_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, yielding every node with the lowest-hash node of its batch-local component."""
    for batch in batches:
        hashes = np.concatenate([batch["hash_a"], batch["hash_b"]])
        hash_order = np.argsort(hashes)
        encoded = (
            pa.concat_arrays([batch["a"], batch["b"]])
            .take(hash_order)
            .dictionary_encode()
        )
        nodes = encoded.dictionary
        node_indices = np.empty(len(hashes), np.int64)
        node_indices[hash_order] = encoded.indices
        node_hashes = np.empty(len(nodes), np.int64)
        node_hashes[node_indices] = hashes

        edges = node_indices.reshape(2, -1).T
        roots = np.arange(len(nodes))
        while len(edges := roots[edges[roots[edges[:, 0]] != roots[edges[:, 1]]]]):
            np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(roots, compressed := roots[roots]):
                roots = compressed
        yield pa.record_batch(
            {"node": nodes, "hash": node_hashes[roots], "parent": nodes.take(roots)}
        )
