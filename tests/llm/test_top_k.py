import numpy as np
import pyarrow as pa
import pytest

from stancelens.llm.top_k import (
    NormBucket,
    build_norm_buckets,
    quantize,
    top_inner_products,
)
from tests.llm.support import make_embeddings_df, records, with_clashing_columns


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        ]
    return sorted(results)


def search(spark, queries, candidates, k, **options):
    queries_df, candidates_df = (
        make_embeddings_df(spark, rows, pa.int64()) for rows in (queries, candidates)
    )
    top_k_df = top_inner_products(
        queries_df, with_clashing_columns(candidates_df), k, **options
    )
    return sorted(map(tuple, top_k_df.collect()))


@pytest.mark.parametrize(
    "width, spread, scale", [(3, 0, 900), (16, 2, 50), (2, 1, 2), (4, 0, 2e8)]
)
def test_results_match_brute_force_over_many_blocks(spark, width, spread, scale):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(900, width)) * rng.lognormal(0, spread, (900, 1)) * scale
    rows = list(enumerate(vectors.astype(int).tolist()))
    actual = search(spark, rows[::6], rows, 7, block_values=100 * (width + 1))
    assert actual == brute_force_top_k(rows[::6], rows, 7)


def test_direction_and_norm_pruning_drop_most_vectors_without_false_negatives():
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(2000, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    for norms in (np.full(2000, 1000), np.geomspace(10_000, 10, 2000)):
        vectors = (directions * norms[:, None]).astype(int)
        vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
        scores = vectors[:50] @ vectors.T
        thresholds = np.sort(scores)[:, -10]
        candidate_mask = NormBucket(np.arange(2000), vectors).candidates(
            vectors[:50], thresholds
        )
        assert candidate_mask[scores >= thresholds[:, None]].all()
        assert candidate_mask.mean() < 0.15


def test_buckets_partition_vectors_by_descending_norm():
    vectors = np.random.default_rng(1).integers(-99, 99, (5000, 3))
    buckets = list(build_norm_buckets(np.arange(5000), vectors))
    assert sorted(np.concatenate([bucket.ids for bucket in buckets])) == list(
        range(5000)
    )
    assert (np.diff(np.concatenate([bucket.lengths for bucket in buckets])) <= 0).all()


def test_handles_edge_case_vectors_and_ids(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, [3, -1]),
        (3, [3, -1]),
        (4, [-5]),
        (5, []),
        (6, [1, 1, 9]),
    ]
    invalid_rows = [
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
        (9, [2**62, 0]),
        (2, [4, 4]),
        valid_rows[2],
    ]
    rows = valid_rows + invalid_rows
    assert search(spark, rows, rows, 10) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )
    assert search(spark, [], rows, 3) == search(spark, rows, [], 3) == []


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [0.5, -0.0001, float("nan"), float("inf"), None, 1e30])]
    )
    actual = records(embeddings_df.select(quantize("embedding", 1024).alias("vector")))
    assert actual == [{"vector": [512, -1, None, None, None, None]}]
    with pytest.raises(TypeError):
        top_inner_products(embeddings_df, embeddings_df)
