import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.support.comparing import assert_rows_equal
from tickloom.llm.neighbours import GraphIndex
from tickloom.llm.proximity_graph import GraphSettings, robust_prune

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_robust_prune_drops_edge_occluded_by_nearer_neighbour():
    angles = np.radians([0, 10, 14, -30, 170])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    source_nodes = np.array([0])
    candidates = np.array([[4, 3, 2, 1]])
    assert robust_prune(
        points, source_nodes, candidates, GraphSettings(3, relaxation=1.0)
    ).tolist() == [[1, 3, 5]]
    assert robust_prune(
        points, source_nodes, candidates, GraphSettings(3, relaxation=1.2)
    ).tolist() == [[1, 3, 4]]


def test_recall_is_high_with_third_of_vectors_in_one_dense_cluster(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(6000, 48))
    vectors[:1000], vectors[1000:2000] = (
        vectors[0],
        vectors[0] + 0.05 * vectors[1000:2000],
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    GraphIndex.build(vectors_df, f"{tmp_path}/index", shard_rows=2000)
    index = GraphIndex.load(spark, f"{tmp_path}/index")
    actual = index.search(
        vectors_df.filter("vec_id % 20 = 0"), count=5, block_rows=100
    ).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rankings = {
        query: np.argsort(
            -(unit_vectors @ unit_vectors[query]).round(12), kind="stable"
        )
        for query in range(0, 6000, 20)
    }
    ground_truth = {
        (query, vec_id)
        for query, ranking in rankings.items()
        for vec_id in ranking[ranking != query][:5]
    }
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(ground_truth)
    assert all(
        row.score
        == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-14
        )
        for row in actual
    )
    assert index.nodes.agg(F.sum(size("vec_ids"))).first()[0] == 6000


def test_search_handles_edge_case_vectors_and_ties(spark, tmp_path):
    collinear_rows = [(1, [1.0, 0.0]), (5, [2.0**1000, 0.0]), (3, [2.0**-1000, 0.0])]
    valid_rows = [*collinear_rows, (2, [3.0, 4.0]), (2, [3.0, 4.0]), (9, [2.0] * 3)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, start=20), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("clash") for name in ("shard", "block", "score", "rank")}
    )
    result_df = GraphIndex.build(vectors_df, f"{tmp_path}/index").search(
        vectors_df, count=5
    )
    expected = {1: [3, 5, 2], 3: [1, 5, 2], 5: [1, 3, 2], 2: [1, 3, 5]}
    ranked = (
        (query, rank, vec_id)
        for query, neighbours in expected.items()
        for rank, vec_id in enumerate(neighbours, start=1)
    )
    assert_rows_equal(
        result_df,
        [
            (query, rank, vec_id, 0.6 if 2 in (query, vec_id) else 1.0)
            for query, rank, vec_id in ranked
        ],
    )


def test_empty_index_returns_no_results(spark, tmp_path):
    index = GraphIndex.build(
        spark.createDataFrame([], VECTORS_SCHEMA), f"{tmp_path}/index"
    )
    assert index.search(
        spark.createDataFrame([(1, [1.0])], VECTORS_SCHEMA), count=5
    ).isEmpty()
