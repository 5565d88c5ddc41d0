"""Greedy beam search over a neighbour graph, for all queries in parallel.

Each query keeps a beam of the best nodes seen so far. A step joins the beam's new nodes to their links, routes the
query to the blocks that hold those nodes, and merges the best candidates into the beam. The graph is bucketed, so it
is neither broadcast nor shuffled, and a node's links are fetched only once per query group.

The required beam width depends on the distribution and number of vectors, so recall is estimated against brute-force
results for a sample of queries. If it is too low, all queries resume with double the beam width.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.neighbour_graph import (
    NeighbourGraph,
    cogroup,
    is_valid_vector,
    materialize_and_clean_shuffle,
    to_matrix,
)
from cohortcast.llm.ragged import (
    from_lists,
    parent_indices,
    run_offsets,
    spread,
    segment_sums,
    to_lists,
)
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.lineage import materialize_pass

_N_RANDOM_ENTRY_POINTS = 4
_N_RECALL_PROBES = 200
_QUERIES_PER_GROUP = 256
_REQUESTS_PER_GROUP = 2**17
_PAIRS_PER_BATCH = 2**12

_REQUEST_SCHEMA = "query bigint, vector array<double>, worst double, block bigint, nodes array<bigint>"
# Beam entries sort by distance (the negated score), then by node. An expanded entry sorts before a new duplicate.
_BEAM_TYPE = "array<struct<distance: double, node: bigint, is_new: boolean>>"


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    beam: int = 192,
    min_recall: float = 0.93,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product, as ``query_id, rank, vec_id, score``.

    Scores are in double precision, and ties are broken by the smaller id. The query's own id is excluded from the
    results and, if indexed, used as an entry point. The ``beam`` is widened until the recall of 200 probe queries
    reaches ``min_recall``. If there are fewer than ``k`` candidates, all are returned.

    Queries with a null id or an invalid vector are skipped, and the rest are deduplicated by id. An id indexed with
    several vectors is returned with its best score. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    width = max(beam, k + 1)
    query_vectors = queries.select(
        F.col(id_col).alias("query_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    query_vectors = query_vectors.filter(
        F.col("query_id").isNotNull() & is_valid_vector(F.col("vector"))
    )
    query_nodes = graph.members.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("node").alias("own")
    )
    entry_points = ", ".join(
        f"pmod(xxhash64(query_id, {i}), {max(graph.n_nodes, 1)})"
        for i in range(_N_RANDOM_ENTRY_POINTS)
    )
    initial_beam = f"transform(array_compact(array(own, {entry_points})), node -> struct(double('inf'), node, true))"
    initial_state = (
        query_vectors.groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
        .join(query_nodes, "query_id", "left")
        .selectExpr(
            "monotonically_increasing_id() AS query",
            "query_id",
            "vector",
            f"{initial_beam}::{_BEAM_TYPE} AS beam",
        )
    )

    state, metrics = materialize_pass(initial_state, n_queries="count(*)")
    while graph.n_nodes and metrics["n_queries"]:
        state = _run_beam_search(
            graph, state, metrics["n_queries"], width, max(k + 1, width // 3)
        )
        if (
            width > 3 * graph.n_nodes
            or _estimate_recall(graph, state, k + 1) >= min_recall
        ):
            break
        reopened_beam = F.transform(
            "beam", lambda entry: entry.withField("is_new", F.lit(True))
        )
        state = state.withColumn("beam", reopened_beam)
        width = 2 * width
    return _rank_results(graph, state, k)


def _run_beam_search(
    graph: NeighbourGraph, state: DataFrame, n_going: int, width: int, top_n: int
) -> DataFrame:
    """Expand each query's beam until it converges, meaning a step adds no new node to its first ``top_n`` entries."""
    is_active = F.expr(f"exists(slice(beam, 1, {top_n}), entry -> entry.is_new)")
    converged = []
    while n_going:
        next_state = expand_beams(graph, state, n_going, width).withColumn(
            "goes_on", is_active
        )
        next_state, metrics = materialize_and_clean_shuffle(
            next_state, n_going="count_if(goes_on)"
        )
        converged.append(next_state.filter("NOT goes_on"))
        state = next_state.filter("goes_on")
        n_going = metrics["n_going"]
    return reduce(DataFrame.unionByName, converged)


def _estimate_recall(graph: NeighbourGraph, state: DataFrame, k: int) -> float:
    """Estimate recall@k on a sample of probe queries, using one brute-force scan of all nodes as ground truth."""
    k, dimension = min(k, graph.n_nodes), graph.dimension
    probes = (
        state.orderBy(F.xxhash64("query_id"))
        .limit(_N_RECALL_PROBES)
        .select("vector", "beam.distance")
        .toArrow()
    )
    probe_vectors = to_matrix(probes["vector"], dimension)

    def compute_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(probe_vectors), k), np.inf)
        for batch in batches:
            distances = -probe_vectors @ to_matrix(batch["vector"], dimension).T
            top_k = np.partition(np.hstack([top_k, distances]), k - 1)[:, :k]
        yield pa.record_batch(
            {"probe": np.repeat(np.arange(len(top_k)), k), "distance": top_k.ravel()}
        )

    rank = F.row_number().over(Window.partitionBy("probe").orderBy("distance"))
    candidates = graph.vectors.select("vector").mapInArrow(
        compute_local_top_k, "probe bigint, distance double"
    )
    kth_nearest = (
        candidates.withColumn("place", rank)
        .filter(F.col("place") == k)
        .toArrow()
        .sort_by("probe")
    )
    kth_distances = kth_nearest["distance"].to_numpy()
    beam_distances, offsets = from_lists(probes["distance"])
    # Allow for floating-point error: beam search and brute force sum the products in different orders.
    is_hit = (
        beam_distances
        <= (kth_distances + 1e-12 * np.abs(kth_distances))[parent_indices(offsets)]
    )
    return np.minimum(segment_sums(is_hit, offsets), k).mean() / k


def expand_beams(
    graph: NeighbourGraph, state: DataFrame, n_queries: int, width: int
) -> DataFrame:
    """Expand the new nodes of every beam. ``n_queries`` affects only how the work is partitioned."""
    block_nodes = graph.block_nodes
    dimension = graph.dimension
    group = F.pmod(F.xxhash64("query"), F.lit(ceil(n_queries / _QUERIES_PER_GROUP)))
    frontier = state.selectExpr(
        "query", "explode(filter(beam, entry -> entry.is_new).node) AS node"
    )
    grouped_frontier = frontier.groupBy(group.alias("group"), "node").agg(
        F.collect_list("query").alias("queries")
    )
    reached = grouped_frontier.join(graph.links.hint("merge"), "node")
    queries = state.selectExpr(
        "query",
        "vector",
        f"coalesce(get(beam, {width - 1}).distance, double('inf')) AS worst",
        "filter(beam, entry -> entry.distance < double('inf')).node AS scored",
    )
    by_query = cogroup(queries.withColumn("group", group), reached, "group")
    requests = by_query.applyInArrow(
        lambda left, right: _build_score_requests(left, right, block_nodes),
        _REQUEST_SCHEMA,
    )

    n_requests_per_block = n_queries * min(
        1, 2 * graph.degree * width * block_nodes / graph.n_nodes
    )
    blocks, group_keys = graph.vectors, ["block"]
    if n_requests_per_block < 1:
        # With so few active queries most blocks get no requests, so prune them before they are serialized to Python.
        requested_blocks = reached.selectExpr(
            f"explode(transform(array_append(links, node), n -> n div {block_nodes})) AS block"
        )
        blocks = blocks.join(requested_blocks.distinct(), "block", "left_semi")
    elif (n_salts := ceil(n_requests_per_block / _REQUESTS_PER_GROUP)) > 1:
        # A block gets too many requests for one task, so salt the key and replicate it for each salt value (``lane``).
        blocks = blocks.selectExpr("*", f"explode(sequence(0L, {n_salts - 1})) AS lane")
        group_keys = ["block", "lane"]
        requests = requests.withColumn(
            "lane", F.pmod(F.xxhash64("query", "block"), F.lit(n_salts))
        )
    by_block = cogroup(requests, blocks, *group_keys)
    candidates = by_block.applyInArrow(
        lambda left, right: _score_candidates(left, right, dimension, width),
        f"query bigint, beam {_BEAM_TYPE}",
    )

    expanded = "transform(filter(beam, e -> e.distance < double('inf')), e -> struct(e.distance, e.node, false))"
    previous_beams = state.selectExpr(
        "query", "query_id", "vector", f"{expanded}::{_BEAM_TYPE} AS beam"
    )
    return (
        previous_beams.unionByName(candidates, allowMissingColumns=True)
        .groupBy("query")
        .agg(
            F.max("query_id").alias("query_id"),
            F.first("vector", ignorenulls=True).alias("vector"),
            F.slice(F.sort_array(F.flatten(F.collect_list("beam"))), 1, width).alias(
                "beam"
            ),
        )
    )


def _build_score_requests(
    queries: pa.Table, reached: pa.Table, block_nodes: int
) -> pa.Table:
    """Build one request per query and block, listing the reached nodes not already scored in the query's beam."""
    queries, (query_ids, query_offsets) = queries.sort_by("query"), from_lists(
        reached["queries"]
    )
    (links, link_offsets), frontier = (
        from_lists(reached["links"]),
        reached["node"].to_numpy(),
    )
    order = np.argsort(query_ids)
    n_links = np.diff(link_offsets)
    candidates = [
        np.setdiff1d(
            np.append(links[spread(link_offsets[rows], n_links[rows])], frontier[rows]),
            scored.values,
        )
        for rows, scored in zip(
            np.split(
                parent_indices(query_offsets)[order],
                run_offsets(query_ids[order])[1:-1],
            ),
            queries["scored"],
        )
    ]
    nodes = np.concatenate(candidates)
    query_idx = np.repeat(np.arange(len(candidates)), list(map(len, candidates)))
    offsets = run_offsets(query_idx, nodes // block_nodes)
    requests = queries.select(["query", "vector", "worst"]).take(
        query_idx[offsets[:-1]]
    )
    requests = requests.append_column(
        "block", pa.array(nodes[offsets[:-1]] // block_nodes)
    )
    return requests.append_column("nodes", to_lists(nodes, offsets))


def _score_candidates(
    requests: pa.Table, block: pa.Table, dimension: int, width: int
) -> pa.Table:
    """Score each request's nodes and return up to ``width`` that are close enough to enter the beam."""
    block = block.sort_by("node")
    vectors = to_matrix(block["vector"], dimension).astype(np.float64)
    query_vectors = to_matrix(requests["vector"], dimension)
    nodes, offsets = from_lists(requests["nodes"])
    node_idx = nodes - block["node"][0].as_py()
    request_idx = parent_indices(offsets)
    distances = np.empty(len(nodes))
    for start in range(0, len(nodes), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        distances[batch] = -np.einsum(
            "ij,ij->i",
            vectors.take(node_idx[batch], 0),
            query_vectors.take(request_idx[batch], 0),
        )

    top_idx = np.flatnonzero(distances <= requests["worst"].to_numpy()[request_idx])
    top_idx = top_idx[np.lexsort([distances[top_idx], request_idx[top_idx]])]
    top_idx = top_idx[
        np.arange(len(top_idx))
        - request_idx[top_idx].searchsorted(request_idx[top_idx])
        < width
    ]
    entries = [distances[top_idx], nodes[top_idx], np.ones(len(top_idx), bool)]
    offsets = run_offsets(request_idx[top_idx])
    beams = to_lists(
        pa.StructArray.from_arrays(entries, ["distance", "node", "is_new"]), offsets
    )
    return pa.table(
        {
            "query": requests["query"].take(request_idx[top_idx][offsets[:-1]]),
            "beam": beams,
        }
    )


def _rank_results(graph: NeighbourGraph, state: DataFrame, k: int) -> DataFrame:
    """Map each beam's top nodes to ranked vector ids. Only a node's ``k + 1`` smallest ids can reach the top ``k``."""
    node_window = Window.partitionBy("node").orderBy("vec_id")
    members = (
        graph.members.distinct()
        .withColumn("place", F.row_number().over(node_window))
        .filter(F.col("place") <= k + 1)
    )
    nearest = lookup_join(
        state.select("query_id", F.inline(F.slice("beam", 1, k + 1))),
        members,
        ["node"],
        "inner",
    )
    scored = (
        nearest.filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.expr("-min(distance) AS score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
