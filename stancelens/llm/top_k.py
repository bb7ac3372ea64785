"""Exact top-k inner product search based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Candidates are partitioned into shards and queries into blocks. Each task searches one shard for one
block, grouping the shard's vectors into buckets of similar norm and scanning them by descending
norm. To enter a query's current top k, a vector needs a cosine similarity of at least

    k-th best score / (query norm * maximum norm in the bucket).

If this local threshold exceeds 1, the query terminates early. Low thresholds allow only norm-based
pruning; high ones also allow coordinate-based pruning. The remaining vectors are scored exactly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stancelens.llm.documents import first_per_key
from stancelens.llm.runtime import Batches, map_groups
from stancelens.llm.vectors import (
    to_padded_matrix,
    assign_block,
    count_blocks,
    explode_block_ids,
)
from stancelens.operators.spreading import top_per_group

_MAX_SQUARED_LENGTH = 9e18
_BUCKET_SIZES = (32, 2048)
_BUCKET_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 4
_QUERIES_PER_BATCH = 512
# Relax the floating-point bounds by this much so that rounding errors never prune a tie.
_PRUNING_TOLERANCE = 1e-6


def quantize(vector: str | Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it doesn't fit in an int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product of integer vectors.

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the lower
    id. A task holds about ``block_values`` query components and as many candidate components.

    Rows are dropped if their id, vector or any component is null, or if the norm is so large that
    a score could overflow. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by
    id, keeping the vector that sorts first. A query returns fewer than ``k`` rows, possibly none,
    if there are not enough candidates. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _prepare_vectors(queries, id_column, vector_column)
    candidates = _prepare_vectors(candidates, id_column, vector_column)
    n_blocks = count_blocks(queries, block_values)
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = max(count_blocks(candidates, block_values), n_cores // n_blocks)
    replicated_queries = queries.select(
        "*", F.lit(True).alias("is_query"), assign_block(n_blocks).alias("block")
    ).withColumn("shard", explode_block_ids(n_shards))
    replicated_candidates = candidates.select(
        "*", F.lit(False).alias("is_query"), assign_block(n_shards).alias("shard")
    ).withColumn("block", explode_block_ids(n_blocks))
    tiles = replicated_queries.unionByName(replicated_candidates).select(
        (F.col("shard") * n_blocks + F.col("block")).alias("tile"),
        "is_query",
        "id",
        "vector",
    )
    search = partial(_search_tile, k, skip_own_id)
    schema = "query_id long, vec_id long, score long"
    local_top_k = map_groups(tiles, "tile", search, schema, n_shards * n_blocks)
    global_top_k = top_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(F.col(id_column).cast("long"), vector_column).toDF("id", "vector")
    if not isinstance(df.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError(f"{vector_column} must hold integers; see quantized")
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    df = df.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))
    return first_per_key(
        df.withColumn("vector", df.vector.cast("array<long>")), "id", "vector"
    )


def _search_tile(k: int, skip_own_id: bool, tile: pa.RecordBatch) -> Batches:
    ids = tile["id"].to_numpy()
    vectors = to_padded_matrix(tile["vector"])
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    buckets = list(build_norm_buckets(ids[~is_query], vectors[~is_query]))
    query_idx = np.flatnonzero(is_query)
    for start in range(0, len(query_idx), _QUERIES_PER_BATCH):
        batch_idx = query_idx[start : start + _QUERIES_PER_BATCH]
        yield _search_buckets(
            buckets, ids[batch_idx], vectors[batch_idx], k, skip_own_id
        )


class NormBucket:
    """Vectors of similar norm, sorted by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self._coordinates = (vectors / self.lengths.clip(min=1)[:, None]).T.astype(
            "f4", order="C"
        )

    def candidates(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors that could reach each query's score threshold."""
        query_norms = np.linalg.norm(queries, axis=1)
        is_candidate = (
            np.outer(query_norms * (1 + _PRUNING_TOLERANCE), self.lengths)
            >= thresholds[:, None]
        )
        min_cosines = (
            thresholds / (query_norms * self.lengths[0]).clip(min=1)
            - _PRUNING_TOLERANCE
        ).clip(0, 1)
        directions = queries / query_norms.clip(min=1)[:, None]
        # Coordinate pruning helps once the threshold fixes the sign on the query's dominant axis.
        is_selective = min_cosines**2 + (directions**2).max(axis=1) > 1
        is_candidate[is_selective] &= self._within_angle(
            directions[is_selective], min_cosines[is_selective]
        )
        return is_candidate

    def _within_angle(
        self, directions: np.ndarray, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the vectors that could be within each query's maximum angle.

        The angles of two vectors to any axis differ by at most the angle between the vectors.
        """
        max_angles = np.arccos(min_cosines)[:, None]
        in_bounds = np.ones((len(directions), len(self.ids)), bool)
        for axes in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
            axis_angles = np.arccos(
                np.take_along_axis(directions, axes[:, None], 1).clip(-1, 1)
            )
            coordinates = self._coordinates[axes]
            in_bounds &= (
                coordinates
                >= np.cos(np.minimum(axis_angles + max_angles, np.pi))
                - _PRUNING_TOLERANCE
            )
            in_bounds &= (
                coordinates
                <= np.cos(np.maximum(axis_angles - max_angles, 0)) + _PRUNING_TOLERANCE
            )
        return in_bounds

    def products(self, queries: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Compute exact inner products where ``mask`` is true; other entries are unspecified."""
        if mask.mean() * queries.shape[1] < 1:
            scores = np.zeros(mask.shape, np.int64)
            rows, columns = np.nonzero(mask)
            scores[mask] = np.einsum("ij,ij->i", queries[rows], self.vectors[columns])
            return scores
        # Doubles multiply much faster and represent every integer below 2**53 exactly.
        fits_double = np.linalg.norm(queries, axis=1).max() * self.lengths[0] < 2.0**52
        exact_type = np.float64 if fits_double else np.int64
        return (queries.astype(exact_type) @ self.vectors.T.astype(exact_type)).astype(
            np.int64
        )


def build_norm_buckets(ids: np.ndarray, vectors: np.ndarray) -> Iterator[NormBucket]:
    """Yield buckets by descending norm, starting small so that score thresholds rise early."""
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms, kind="stable")
    negated_norms, start = -norms[order], 0
    while start < len(order):
        n_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_LENGTH_RATIO, "right"
            )
            - start
        )
        members = order[start : start + np.clip(min(n_similar, start), *_BUCKET_SIZES)]
        yield NormBucket(ids[members], vectors[members])
        start += len(members)


def _search_buckets(
    buckets: list[NormBucket],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    norm_bounds = np.linalg.norm(queries, axis=1) * (1 + _PRUNING_TOLERANCE)
    thresholds = np.full(len(queries), np.iinfo(np.int64).min)
    query_idx = ids = scores = np.zeros(0, np.int64)
    for bucket in buckets:
        active = np.flatnonzero(norm_bounds * bucket.lengths[0] >= thresholds)
        if not len(active):
            break
        is_candidate = bucket.candidates(queries[active], thresholds[active])
        if skip_own_id:
            is_candidate &= query_ids[active, None] != bucket.ids
        products = bucket.products(queries[active], is_candidate)
        rows, columns = np.nonzero(
            is_candidate & (products >= thresholds[active, None])
        )
        query_idx = np.append(query_idx, active[rows])
        ids = np.append(ids, bucket.ids[columns])
        scores = np.append(scores, products[rows, columns])
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == k - 1]
        top_k_idx = order[ranks < k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        query_idx = query_idx[top_k_idx]
        ids = ids[top_k_idx]
        scores = scores[top_k_idx]
    return pa.record_batch(
        {"query_id": query_ids[query_idx], "vec_id": ids, "score": scores}
    )
