"""Distributed connected components. The graph does not have to fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.joins import LookupTable
from cohortcast.operators.lineage import materialize_table

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``root`` to one edge per node, pointing to its component's minimum.

    Two steps alternate until every component is a star. First, pointer jumping redirects each edge to its root's
    smallest root, which halves long chains. Then edges are partitioned by node, and each task links its locally
    connected nodes to their minimum. Edges are never grouped by root, so a giant component does not cause skew.
    """
    edges = materialize_table(edges)
    while True:
        root_bounds = edges.groupBy("node").agg(
            F.min("root").alias("above"), F.max("root").alias("largest")
        )
        parents = LookupTable(
            root_bounds.withColumnRenamed("node", "root"),
            ["root"],
            forks="count_if(above < largest)",
        )
        if (
            not parents.measured["forks"]
            and parents.attach(edges, "left_semi").isEmpty()
        ):
            return parents.rows.select(
                F.col("root").alias("node"), F.col("above").alias("root")
            )
        redirected_edges = parents.attach(edges).select(
            "node", F.coalesce("above", "root").alias("root")
        )
        partitioned_edges = (
            redirected_edges.repartition("node").distinct().sortWithinPartitions("node")
        )
        edges = materialize_table(
            partitioned_edges.mapInArrow(_link_to_min_root, EDGE_SCHEMA)
        )


def _link_to_min_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch. The last node's edges may span batches, so its new edge is carried over."""
    carryover = np.zeros((2, 0), np.int64)
    for batch in batches:
        node_ids, endpoints = np.unique(
            np.hstack([carryover, [batch["node"], batch["root"]]]), return_inverse=True
        )
        roots = union_sets(np.arange(len(node_ids)), *endpoints.reshape(2, -1))
        star_edges = np.stack([node_ids, node_ids[roots]])[
            :, roots != np.arange(len(node_ids))
        ]
        carryover = star_edges[:, -1:]
        yield pa.record_batch(list(star_edges[:, :-1]), ["node", "root"])
    yield pa.record_batch(list(carryover), ["node", "root"])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets and return the updated ``roots``, which maps each element to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        if not len(left):
            return roots
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
