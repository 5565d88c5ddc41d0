"""An approximate nearest neighbour graph for inner product similarity, built by NN-descent.

Every node starts with random neighbours. Each iteration forms a node's neighbourhood from its forward neighbours and
a sample of its reverse neighbours, joins in their vectors, and compares the members pairwise (the local join). Every
node is thus compared with its neighbours' neighbours and keeps the best candidates seen so far. Neighbourhoods and
node blocks are capped in size, which bounds the work per task.

Vectors are written once to a bucketed table, and an iteration rewrites only the links. The local join shuffles
int8-quantized sketches of the vectors, which are accurate enough to select neighbours. Searches score the
full-precision vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from cohortcast.llm.ragged import (
    from_lists,
    parent_indices,
    run_offsets,
    spread,
    to_lists,
)
from cohortcast.operators.grouping import add_row_number
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.lineage import materialize_pass, materialize_table
from cohortcast.settings import SHUFFLE_PARTITIONS
from cohortcast.sources.buckets import materialize_bucketed

BLOCK_NODES = 8192

# A neighbourhood emits only the top few candidates per member. The rest can still be found in other neighbourhoods.
_CANDIDATES_PER_MEMBER = 4
_NEIGHBOURHOODS_PER_BATCH = 256
_CANDIDATES_SCHEMA = "node bigint, links array<bigint>, scores array<float>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index. ``vectors`` holds each node's ``block`` and ``vector``, and ``links`` holds its adjacency list.

    ``vectors`` is bucketed by block and ``links`` by node. ``members`` maps each ``vec_id`` to its ``node``: identical
    vectors are deduplicated into one node, and nodes are numbered from 0 in order of their smallest id.
    """

    vectors: DataFrame
    links: DataFrame
    members: DataFrame
    n_nodes: int
    dimension: int
    degree: int
    block_nodes: int


def is_valid_vector(vector: Column) -> Column:
    """Check that the vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return is_finite & F.exists(vector, lambda component: component != 0)


def build_graph(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    degree: int = 32,
    settled: float = 0.2,
    block_nodes: int = BLOCK_NODES,
) -> NeighbourGraph:
    """Build the graph index. It converges once an iteration replaces at most the fraction ``settled`` of neighbours.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded, duplicate rows count once, and other columns are ignored. Empty input gives a
    graph with no nodes.
    """
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")
    )
    rows = rows.where(F.col("vec_id").isNotNull() & is_valid_vector(F.col("vector")))
    hash_cols = {
        "digest_a": F.xxhash64("vector"),
        "digest_b": F.xxhash64(F.lit(1), "vector"),
    }
    rows = materialize_table(rows.withColumns(hash_cols))
    deduplicated = rows.groupBy(*hash_cols).agg(
        F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector")
    )
    indexed = add_row_number(
        deduplicated, [], ["vec_id", *hash_cols], "node"
    ).withColumn("node", F.col("node") - 1)
    with_max_abs = indexed.drop("vec_id").withColumn(
        "peak", F.expr("double(array_max(transform(vector, x -> abs(x))))")
    )
    nodes, metrics = materialize_pass(
        with_max_abs,
        n_nodes="count(*)",
        dimension="max(size(vector))",
        peak="max(peak)",
    )
    n_nodes = metrics["n_nodes"]
    dimension = metrics["dimension"] or 1
    # Use the largest blocks a task can hold, but shrink them if that would leave cores idle.
    block_nodes = min(
        block_nodes, n_nodes // vectors.sparkSession.sparkContext.defaultParallelism + 1
    )

    sketch = F.expr("transform(vector, x -> tinyint(round(x / peak * 127))) AS sketch")
    scale = (F.col("peak") / (metrics["peak"] or 1)).cast("float").alias("scale")
    quantized = materialize_bucketed(nodes.select("node", sketch, scale), "node")

    random_links = f"transform(sequence(1, {degree}), i -> pmod(xxhash64(node, i), {max(n_nodes, 1)}))"
    graph = nodes.selectExpr(
        "node", f"array_remove(array_distinct({random_links}), node) AS links"
    ).selectExpr(
        "*",
        "array_repeat(float('-inf'), size(links)) AS scores",
        "array_repeat(true, size(links)) AS fresh",
    )
    n_updates, iteration = n_nodes * degree, 0
    while n_updates > settled * n_nodes * degree:
        updated_graph = _run_nn_descent_iteration(
            graph, quantized, iteration, degree, dimension, block_nodes
        )
        graph, metrics = materialize_and_clean_shuffle(
            updated_graph, n_fresh="sum(size(array_remove(fresh, false)))"
        )
        n_updates = metrics["n_fresh"]
        iteration = iteration + 1

    # Add reverse links for the search to follow, and a ring through all nodes so that every node is reachable.
    reverse = _top_reverse_neighbours(graph, degree)
    links = f"array_distinct(concat(links, coalesce(backward, array()), array((node + 1) % {max(n_nodes, 1)})))"
    return NeighbourGraph(
        materialize_bucketed(
            nodes.selectExpr(f"node div {block_nodes} AS block", "node", "vector"),
            "block",
        ),
        materialize_bucketed(
            graph.join(reverse, "node", "left").selectExpr("node", f"{links} AS links"),
            "node",
        ),
        lookup_join(
            rows.drop("vector"), nodes.select("node", *hash_cols), list(hash_cols)
        ).select("vec_id", "node"),
        n_nodes,
        dimension,
        degree,
        block_nodes,
    )


def _top_reverse_neighbours(graph: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` reverse neighbours per node, preferring those with the highest cosine similarity.

    Each task applies the limit before the shuffle, so a node with a high in-degree does not become a hot key.
    """
    edges = graph.select("node", F.inline(F.arrays_zip("links", "scores")))
    rank = F.row_number().over(
        Window.partitionBy("links").orderBy(F.desc("scores"), "node")
    )
    top_edges = edges.withColumn("place", rank).where(F.col("place") <= limit)
    return top_edges.groupBy(F.col("links").alias("node")).agg(
        F.collect_list("node").alias("backward")
    )


def _run_nn_descent_iteration(
    graph: DataFrame,
    quantized: DataFrame,
    seed: int,
    degree: int,
    dimension: int,
    block_nodes: int,
) -> DataFrame:
    def sample_slots(slots_sql: str) -> str:
        shuffled = f"sort_array(transform({slots_sql}, seat -> struct(xxhash64(node, seat, {seed}), seat)))"
        return f"if(size({slots_sql}) > {degree}, slice({shuffled}, 1, {degree}).seat, {slots_sql})"

    n_partitions = SHUFFLE_PARTITIONS.of(graph.sparkSession)
    block = F.expr(f"node div {block_nodes}")
    encoded_links = "zip_with(links, fresh, (link, is_new) -> 2 * link + int(is_new))"
    forward = _assign_neighbourhood_slots(
        graph.selectExpr("node", f"array_append({encoded_links}, 2 * node) AS members"),
        block_nodes,
    )
    # The neighbourhoods a node belongs to identify its reverse neighbours. Add a sample of them to its own.
    reverse_neighbours = (
        forward.withColumns(
            {
                "block": block,
                "seats": F.expr(sample_slots("array_remove(seats, 2 * node)")),
            }
        )
        .repartition(n_partitions, "block")
        .groupBy("block", "node")
        .agg(F.flatten(F.collect_list("seats")).alias("seats"))
    )
    reverse = _assign_neighbourhood_slots(
        reverse_neighbours.selectExpr("node", f"{sample_slots('seats')} AS members"),
        block_nodes,
    )
    by_node = forward.union(reverse).repartition(n_partitions, "node")
    slots = by_node.groupBy("node", "block").agg(
        F.flatten(F.collect_list("seats")).alias("seats")
    )
    thresholds = graph.selectExpr(
        "node", f"coalesce(get(scores, {degree - 1}), float('-inf')) AS worst"
    )
    enriched = slots.join(quantized.hint("merge"), "node").join(
        thresholds.hint("merge"), "node"
    )
    candidates = enriched.groupBy("block").applyInArrow(
        lambda members: _local_join(members, degree, dimension), _CANDIDATES_SCHEMA
    )

    by_block = cogroup(
        graph.withColumn("block", block), candidates.withColumn("block", block), "block"
    )
    return by_block.applyInArrow(
        lambda left, right: _update_neighbours(left, right, degree),
        graph.schema.toNullable(),
    )


def _assign_neighbourhood_slots(
    neighbourhoods: DataFrame, block_nodes: int
) -> DataFrame:
    """Invert each neighbourhood's ``members`` into each member's slots (``seats``) per ``block`` of neighbourhoods.

    Both arrays encode entries as ``2 * node + is_new``, where the low bit marks a member new to that neighbourhood.
    """

    def invert_membership(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = from_lists(batch["members"])
            neighbourhood_ids = batch["node"].to_numpy()[parent_indices(offsets)]
            order = np.lexsort([members >> 1, neighbourhood_ids // block_nodes])
            members = members[order]
            neighbourhood_ids = neighbourhood_ids[order]
            blocks = neighbourhood_ids // block_nodes
            nodes = members >> 1
            offsets = run_offsets(blocks, nodes)
            slots = to_lists(2 * neighbourhood_ids + (members & 1), offsets)
            yield pa.record_batch(
                {
                    "block": blocks[offsets[:-1]],
                    "node": nodes[offsets[:-1]],
                    "seats": slots,
                }
            )

    return neighbourhoods.mapInArrow(
        invert_membership, "block bigint, node bigint, seats array<bigint>"
    )


def _local_join(members: pa.Table, degree: int, dimension: int) -> pa.Table:
    """Compare members pairwise within each neighbourhood of a block, and return each member's top candidates.

    Pairs in which neither member is new are excluded.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    thresholds = members["worst"].to_numpy()
    quantized = to_matrix(members["sketch"], dimension)
    scales = members["scale"].to_numpy()
    slots, offsets = from_lists(members["seats"])
    order = np.argsort(slots >> 1, kind="stable")
    slots = slots[order]
    member_idx = parent_indices(offsets)[order]
    unique_idx = run_offsets(slots >> 1, member_idx)[:-1]
    slots = np.maximum.reduceat(slots, unique_idx)
    member_idx = member_idx[unique_idx]

    sizes = np.diff(run_offsets(slots >> 1))
    is_occupied = np.arange(sizes.max()) < sizes[:, None]
    neighbourhoods = np.zeros(is_occupied.shape, np.int64)
    is_new = np.zeros_like(is_occupied)
    neighbourhoods[is_occupied], is_new[is_occupied] = member_idx, slots & 1
    cutoff_idx = max(neighbourhoods.shape[1] - _CANDIDATES_PER_MEMBER, 0)

    candidates = []
    for start in range(0, len(neighbourhoods), _NEIGHBOURHOODS_PER_BATCH):
        rows, occupied, new = (
            array[start : start + _NEIGHBOURHOODS_PER_BATCH]
            for array in (neighbourhoods, is_occupied, is_new)
        )
        vectors = quantized[rows].astype(np.float32)
        # Omit a member's own scale, since it does not affect the ranking of its neighbours.
        scores = vectors @ vectors.transpose(0, 2, 1) * scales[rows][:, None, :]
        is_candidate = (
            scores >= np.where(occupied, thresholds[rows], np.inf)[:, :, None]
        ) & (new[:, :, None] | new[:, None, :])
        is_candidate &= occupied[:, None, :] & ~np.eye(rows.shape[1], dtype=bool)
        is_candidate &= (
            scores
            >= np.sort(np.where(is_candidate, scores, -np.inf))[:, :, cutoff_idx, None]
        )
        neighbourhood_idx, src, dst = np.nonzero(is_candidate)
        candidates.append(
            (
                rows[neighbourhood_idx, src],
                rows[neighbourhood_idx, dst],
                scores[is_candidate],
            )
        )
    src, dst, scores = map(np.concatenate, zip(*candidates))
    top_idx = _top_candidate_indices(src, dst, scores, degree)
    offsets = run_offsets(src[top_idx])
    links = to_lists(nodes[dst[top_idx]], offsets)
    scores = to_lists(scores[top_idx], offsets)
    return pa.table(
        {"node": nodes[src[top_idx][offsets[:-1]]], "links": links, "scores": scores}
    )


def _update_neighbours(nodes: pa.Table, candidates: pa.Table, degree: int) -> pa.Table:
    """Merge the current and candidate neighbours of each node in a block, keeping the top ``degree``."""
    nodes = nodes.sort_by("node")
    edge_lists = []
    for table in (nodes, candidates):
        links, offsets = from_lists(table["links"])
        edge_lists.append(
            (
                table["node"].to_numpy()[parent_indices(offsets)],
                links,
                from_lists(table["scores"])[0],
            )
        )
    src, dst, scores = map(np.concatenate, zip(*edge_lists))
    top_idx = _top_candidate_indices(src, dst, scores, degree)
    offsets = np.append(
        src[top_idx].searchsorted(nodes["node"].to_numpy()), len(top_idx)
    )
    flat_columns = {
        "links": dst[top_idx],
        "scores": scores[top_idx],
        "fresh": top_idx >= len(edge_lists[0][0]),
    }
    columns = {name: to_lists(values, offsets) for name, values in flat_columns.items()}
    return pa.table({"node": nodes["node"], **columns})


def _top_candidate_indices(
    src: np.ndarray, dst: np.ndarray, scores: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the top ``limit`` distinct edges per source node, ordered by source and descending score.

    Deduplication keeps the first scored occurrence of each edge.
    """
    edge_keys = (src - src.min(initial=np.iinfo(np.int64).max)) * (
        dst.max(initial=0) + 1
    ) + dst
    order = np.argsort(2 * edge_keys + np.isinf(scores), kind="stable")
    unique_idx = order[run_offsets(edge_keys[order])[:-1]]
    ranked_idx = unique_idx[np.lexsort([-scores[unique_idx], src[unique_idx]])]
    offsets = run_offsets(src[ranked_idx])
    return ranked_idx[spread(offsets[:-1], np.minimum(np.diff(offsets), limit))]


def materialize_and_clean_shuffle(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``materialize_pass``, then trigger a JVM garbage collection to release its shuffle files.

    Spark only cleans up shuffle files on garbage collection, which otherwise may not run for many iterations.
    """
    result = materialize_pass(df, **metric_exprs)
    df.sparkSession._jvm.System.gc()
    return result


def cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``. Columns are re-aliased to avoid ambiguity when both sides share lineage."""
    return (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )


def to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimension``."""
    values, offsets = from_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dimension)
    if len(values) == lengths.sum() == len(lengths) * dimension:
        return values.reshape(-1, dimension)
    matrix = np.zeros((len(lengths), dimension), values.dtype)
    matrix[np.arange(dimension) < lengths[:, None]] = values[
        spread(offsets[:-1], lengths)
    ]
    return matrix
