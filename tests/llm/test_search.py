import math
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm.queries import LARGEST_INNER_PRODUCTS_SQL, largest_inner_products
from logloom.llm.search import Bucket, quantize, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = (
            (sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        ranked = sorted(
            (min(max(-score, 1 - 2**63), 2**63 - 1), vec_id) for score, vec_id in scores
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize(
    ("width", "spread"), [(3, 0.0), (16, 1.5)], ids=["equal lengths", "unequal lengths"]
)
def test_top_k_matches_brute_force_across_many_buckets(
    spark, many_partitions, width, spread
):
    rng = np.random.default_rng(width)
    directions = rng.normal(size=(1500, width))
    norms = 60 * rng.lognormal(0, spread, (1500, 1))
    vectors = (
        directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms
    ).astype(int)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual_df = top_inner_products(
        table(spark, rows[::20]), table(spark, rows), 5, bucket_rows=100, block_rows=30
    )
    assert_same_rows(actual_df, brute_force_top_k(rows[::20], rows, 5))


@pytest.mark.parametrize(
    ("width", "spread"), [(3, 0.0), (32, 2.0)], ids=["by coordinates", "by length"]
)
def test_pruning_skips_most_inner_products_without_losing_recall(width, spread):
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(4000, width))
    norms = 10_000 * rng.lognormal(0, spread, (4000, 1))
    vectors = (
        directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms
    ).astype(np.int64)
    scores = vectors[:300] @ vectors.T
    bucket = Bucket(vectors)
    thresholds = np.sort(scores, axis=1)[:, -3]
    actual_pairs = {
        (query_index, match_index)
        for query_index, match_indices, _ in bucket.products(vectors[:300], thresholds)
        for match_index in match_indices
    }
    assert actual_pairs == set(map(tuple, np.argwhere(scores >= thresholds[:, None])))
    assert bucket.products_computed < scores.size / 5


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_vectors(spark, k):
    large_value = 2_000_000_001
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (2, [1, 2]),
        (3, [0, 0]),
        (4, []),
        (5, [-7]),
        (6, [-1, -2, 9]),
    ]
    valid_rows += [
        (7, [large_value, 1]),
        (8, [large_value, 0]),
        (9, [large_value, 2]),
        (12, [2**63 - 1, 0]),
        (13, [-(2**63), 5]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [5, 5]), (10, None), (11, [1, None])]
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, k, bucket_rows=3),
        brute_force_top_k(valid_rows, valid_rows, k),
    )


def test_returns_no_rows_for_empty_input_or_only_self_matches(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert all(
        top_inner_products(*inputs, 3).isEmpty()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = F.array(
        *map(F.lit, [0.5, -0.001, None, math.nan, math.inf, -math.inf])
    ).cast("array<float>")
    assert spark.range(1).select(quantize(vector, 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_sample_embedding_results_match_reference_sql(spark, large_data):
    assert_same_rows(
        largest_inner_products(spark, large_data),
        run_corpus_sql(LARGEST_INNER_PRODUCTS_SQL, large_data),
    )
