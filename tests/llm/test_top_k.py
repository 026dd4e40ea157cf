"""Tests for top-k vector search, using a brute-force ranking as the reference."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from tenorwise.llm.top_k import find_top_k_indices, quantize, top_k
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        others = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        ]
        top_matches = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_matches
        ]
    return sorted(results)


def search(spark, queries, candidates, k, **size_options):
    dfs = (spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (queries, candidates))
    dfs = (with_conflicting_columns(df, "shard", "block", "score") for df in dfs)
    return sorted(map(tuple, top_k(*dfs, k, **size_options).collect()))


@settings(deadline=None, max_examples=200)
@given(
    arrays(
        int,
        st.tuples(st.integers(1, 40), st.integers(1, 5)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 6),
)
def test_pruning_never_drops_top_k_match(vectors, k):
    ids = np.arange(len(vectors))
    matrix = vectors.astype(np.float32)
    batches = find_top_k_indices(matrix, ids, matrix, ids, k)
    actual = [
        pair
        for query_indices, match_indices, _ in batches
        for pair in zip(query_indices, match_indices)
    ]
    rows = list(enumerate(vectors.tolist()))
    assert sorted(actual) == sorted(
        row[::2] for row in brute_force_top_k(rows, rows, k)
    )


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-5, 6, (1000, 8)).astype(np.float32)
    vectors[:3] = 100
    query, ids = np.ones((1, 8)), np.arange(1000)
    ((_, match_indices, depth),) = find_top_k_indices(
        query, np.array([-1]), vectors, ids, k=3
    )
    assert sorted(match_indices) == [0, 1, 2] and depth == 500


def test_multiple_shards_and_blocks_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (300, 6))
    vectors[::3] = 4
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows[::10], rows, 7, shard_rows=50, block_rows=8)
    assert actual == brute_force_top_k(rows[::10], rows, 7)


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 3]),
        (3, []),
        (4, [1, 1, 1]),
        (4, [1, 1, 1]),
    ]
    rows = [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    assert search(spark, rows, rows, 20) == brute_force_top_k(
        valid_rows[:4], valid_rows, 20
    )


def test_high_dimensional_vectors_are_not_truncated(spark):
    rows = [(1, [1] + [0] * 20_000 + [7]), (2, [0] * 20_001 + [3]), (3, [5, 1])]
    assert search(spark, rows, rows, 2) == brute_force_top_k(rows, rows, 2)


def test_empty_tables(spark):
    assert search(spark, [], [(1, [1])], 3) == search(spark, [(1, [1])], [], 3) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None, []]
    df = spark.createDataFrame([(row,) for row in rows], "x array<float>")
    actual = [vector for (vector,) in df.select(quantize(col("x"))).collect()]
    assert actual == [[32, -1], None, None, None, None, []]
