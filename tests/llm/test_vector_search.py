"""Test pivot-based vector search against brute-force scoring."""

import math

import numpy as np

from fareweather.llm import queries
from fareweather.llm.vector_search import (
    PivotSearch,
    PivotTable,
    choose_pivots,
    compute_pivot_distances,
    top_k_inner_product,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_matches_sql_definition,
    create_df,
    add_conflicting_columns,
)


def create_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>")
    )


def test_query_matches_sql_definition(spark, large_dir):
    assert_matches_sql_definition(spark, queries.nearest_vectors, large_dir)


def test_handles_ties_and_varying_norms_across_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (600, 4)) * rng.choice([0, 1, 1, 50], (600, 1))
    vectors_df = create_vectors_df(spark, enumerate((vectors / 1024).tolist()))
    config = PivotSearch(pivots=5, query_block=10, candidate_block=200)
    expected = []
    for query_id in range(0, 600, 20):
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:7], 1)
        ]
    assert_same_rows(
        top_k_inner_product(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 7, config
        ),
        expected,
    )


def test_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(20, 32))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        np.repeat(centroids, 200, axis=0) + rng.normal(0, 10, (4000, 32))
    ).astype(np.int64)
    distances = compute_pivot_distances(vectors, choose_pivots(vectors[::10], 24))
    table = PivotTable(np.arange(4000), vectors, distances)
    for query_id in range(0, 4000, 400):
        ranked_ids = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
        actual = table.best(query_id, vectors[query_id], distances[query_id], 10)
        assert list(actual) == ranked_ids[ranked_ids != query_id][:10].tolist()
    assert table.evaluated < 0.1 * 10 * 4000


def test_handles_edge_case_vectors(spark):
    valid_rows = [*[(0, [1.0, 1.0]), (1, [0.5])] * 2, (2, []), (3, [-1e-9, 0, 9.0])]
    overflow_rows = [(4, [2.0**50, 0.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (None, [1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *overflow_rows, *invalid_rows, (9, [1e30])]
    )
    result_df = top_k_inner_product(
        vectors_df.filter("vec_id IN (0, 5, 7)"), vectors_df
    )
    expected = [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 1, 512 * 1024),
        (0, 3, 2, 0),
        (0, 4, 3, -1024),
    ]
    assert_same_rows(result_df, expected)


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert collect_rows(top_k_inner_product(vectors_df, empty_df)) == []
    assert collect_rows(top_k_inner_product(empty_df, vectors_df)) == []
