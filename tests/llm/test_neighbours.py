"""Test graph-based nearest-neighbour search against brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import neighbour_search
from cohortcast.llm.neighbour_graph import build_graph
from cohortcast.llm.neighbour_search import search_graph

SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_is_high_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(1800, 24)) * rng.uniform(0.5, 2, (1800, 1))).astype(
        np.float32
    )
    vectors[1200:] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).coalesce(2)
    graph = build_graph(df, degree=10, block_nodes=500)
    # Recall is too low at this beam width, which forces the search to widen the beam.
    result = (
        search_graph(graph, df.where("vec_id % 20 = 0"), 10, beam=16)
        .toPandas()
        .sort_values("rank")
    )

    assert graph.n_nodes == 1200 and graph.members.count() == 1800
    recalls = []
    for query_id, hits in result.groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert list(hits["rank"]) == list(range(1, 11))
        assert list(hits.score) == pytest.approx(scores[hits.vec_id], rel=1e-12)
        assert list(zip(-hits.score, hits.vec_id)) == sorted(
            zip(-hits.score, hits.vec_id)
        )
        recalls.append(
            np.isin(hits.vec_id, np.argsort(-scores, kind="stable")[:10]).mean()
        )
    assert len(recalls) == 90 and np.mean(recalls) >= 0.9


def test_beam_expansion_avoids_vector_shuffle_and_is_independent_of_query_count(
    spark, monkeypatch
):
    vectors = np.random.default_rng(5).normal(size=(300, 8)).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).coalesce(1)
    graph = build_graph(df, degree=3, settled=0.9, block_nodes=5)
    beam_expr = "array(struct(double('inf') AS distance, vec_id AS node, true AS is_new)) AS beam"
    state = df.where("vec_id < 3").selectExpr(
        "vec_id AS query", "vec_id AS query_id", "embedding", beam_expr
    )
    state = state.withColumn("vector", F.col("embedding").cast("array<double>"))

    sparse, baseline = (
        neighbour_search.expand_beams(graph, state, n_queries, 4)
        for n_queries in (1, 100)
    )
    monkeypatch.setattr(neighbour_search, "_REQUESTS_PER_GROUP", 16)
    with_small_groups = neighbour_search.expand_beams(graph, state, 100, 4)
    assert (
        baseline._jdf.queryExecution().executedPlan().toString().count("Bucketed: true")
        == 2
    )
    assert (
        sorted(sparse.collect())
        == sorted(baseline.collect())
        == sorted(with_small_groups.collect())
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (4, [-2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])], SCHEMA
    )
    df = df.coalesce(1).selectExpr("*", "'x' AS node", "'y' AS vector", "0 AS rank")
    result = search_graph(build_graph(df), df.where("vec_id NOT IN (2, 3)"), 20)
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, -2.0),
        (4, 1, 1, -2.0),
        (4, 2, 2, -2.0),
        (4, 3, 3, -2.0),
    ]
