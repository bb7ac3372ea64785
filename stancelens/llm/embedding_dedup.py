"""Group near-duplicate embeddings using one HNSW index per shard.

1. Deduplicate identical vectors, assign them to shards at random, and index each shard.
2. Query every shard with every vector. Each task takes a pair of shards and searches each with the
   other's vectors. A neighbourhood is a connected component of the resulting candidate pairs. The
   beam width doubles until both per-query recall and neighbourhood link recall, measured against
   brute force, meet the target.
3. Verify each neighbourhood's cosine similarities blockwise in double precision. Tasks emit only a
   link count and a root per vector, however dense the group.
4. Merge the roots from all tasks into connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.graphs.components import find_connected_components
from stancelens.llm.arrays import (
    flatten_lists,
    to_list_array,
    find_component_roots,
    mix64,
    lengths_to_offsets,
    find_run_offsets,
)
from stancelens.llm.documents import first_per_key
from stancelens.llm.hnsw import SmallWorld
from stancelens.llm.runtime import Batches, map_groups
from stancelens.llm.vectors import (
    to_padded_matrix,
    assign_block,
    count_blocks,
    explode_block_ids,
    is_finite,
)
from stancelens.operators.spreading import join_lookup
from stancelens.workspace import materialize

_GRAPH_DEGREE = 16
_BEAM_WIDTHS = (16, 32, 64, 128, 256, 512)
_AUDIT_QUERIES, _LINK_AUDIT_QUERIES = 256, 1024
_PRODUCTS_PER_BATCH = 1 << 20
# Searches run in single precision, so relax the threshold to avoid missing borderline links.
_COSINE_TOLERANCE = 1e-4

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class ShardSearch(NamedTuple):
    """An HNSW graph and its query vectors, with their starting row offsets within a task."""

    graph: SmallWorld
    first_node: int
    queries: np.ndarray
    first_query: int


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    min_recall: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_values: int = 3_000_000,
    min_shards: int = 4,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and assign connected components.

    Returns ``vec_id``, ``n_links`` (number of other vectors linked directly), ``component_id`` (the
    lowest reachable id) and ``kept`` (whether ``vec_id`` equals ``component_id``). No link falls
    below the threshold. Each link is searched for in both directions, with recall validated against
    ``min_recall`` in each. A shard holds about ``shard_values`` scalar values, and the cost scales
    with rows times shards.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Shorter vectors are zero-padded. Identical vectors are linked. Rows are deduplicated by id,
    keeping the greatest valid vector; rows with a null id are dropped. Other columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    vectors_df = embeddings.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.when(is_valid, vector).alias("vector"),
    )
    vectors_df = first_per_key(vectors_df, "id", F.desc("vector"))
    distinct_df = materialize(
        vectors_df.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    n_shards = max(
        count_blocks(distinct_df, shard_values, 2 * _GRAPH_DEGREE), min_shards
    )
    links_df = materialize(_link_shards(distinct_df, n_shards, threshold, min_recall))
    degrees_df = links_df.groupBy(F.col("id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    members_df = join_lookup(
        vectors_df, distinct_df.withColumnRenamed("id", "node"), "vector"
    ).drop("vector")
    components_df = degrees_df.join(
        find_connected_components(links_df.select("id", "root")), "node", "left"
    )
    component_id = F.coalesce("root", "node", "id")
    return join_lookup(members_df, components_df, "node").select(
        F.col("id").alias("vec_id"),
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _link_shards(
    distinct_df: DataFrame, n_shards: int, threshold: float, recall: float
) -> DataFrame:
    """Return ``n_links`` and the lowest reachable id (``root``) per linked id and shard pair."""
    schema = (
        "vector array<double>, id long, copies long, shard long, neighbours array<int>"
    )
    sharded_df = distinct_df.select(
        "vector", "id", "copies", assign_block(n_shards).alias("shard")
    )
    indexed_df = map_groups(sharded_df, "shard", _index_shard, schema, n_shards)
    low = F.least("shard", "other")
    high = F.greatest("shard", "other")
    pairs_df = indexed_df.withColumn("other", explode_block_ids(n_shards)).withColumn(
        "pair", F.shiftright(high * (high + 1), 1) + low
    )
    link_pair = partial(_link_shard_pair, threshold, recall)
    n_pairs = n_shards * (n_shards + 1) // 2
    return map_groups(
        pairs_df, "pair", link_pair, "id long, n_links long, root long", n_pairs
    )


def _sort_in_node_order(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sort by shard, then by id hash, for a pseudorandom order that is the same in every task."""
    return rows.take(
        np.lexsort((mix64(rows["id"].to_numpy()), rows["shard"].to_numpy()))
    )


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Scale each vector by a power of two to preserve cosines and avoid overflow when squaring."""
    matrix = to_padded_matrix(vectors)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-30)).astype(
        np.float32
    )


def _index_shard(rows: pa.RecordBatch) -> Batches:
    """Build a shard's HNSW index and append each row's ``neighbours``, bottom layer first."""
    rows = _sort_in_node_order(rows)
    layers = SmallWorld.build(
        _normalize_rows(_rescale_vectors(rows["vector"])), _GRAPH_DEGREE
    ).layers
    nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = np.concatenate(layers)[np.argsort(nodes, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(nodes) * adjacency.shape[1])
    yield rows.append_column("neighbours", to_list_array(adjacency.ravel(), offsets))


def _load_graph(unit_vectors: np.ndarray, neighbours: pa.ListArray) -> SmallWorld:
    values, offsets = flatten_lists(neighbours)
    adjacency, offsets = values.reshape(-1, 2 * _GRAPH_DEGREE), offsets // (
        2 * _GRAPH_DEGREE
    )
    layer_counts = np.diff(offsets)
    layers = [
        adjacency[offsets[:-1][layer_counts > level] + level]
        for level in range(layer_counts.max())
    ]
    return SmallWorld(unit_vectors, layers)


def _link_shard_pair(
    threshold: float, min_recall: float, rows: pa.RecordBatch
) -> Batches:
    rows = _sort_in_node_order(rows)
    shard_bounds = list(pairwise(find_run_offsets(rows["shard"].to_numpy()).tolist()))
    is_self_pair = rows["shard"][0] == rows["other"][0]
    if len(shard_bounds) == 1 and not is_self_pair:
        return
    matrix = _rescale_vectors(rows["vector"])
    unit_vectors = _normalize_rows(matrix)
    searches = []
    for (start, stop), (query_start, query_stop) in zip(
        shard_bounds, reversed(shard_bounds)
    ):
        graph = _load_graph(unit_vectors[start:stop], rows["neighbours"][start:stop])
        searches.append(
            ShardSearch(graph, start, unit_vectors[query_start:query_stop], query_start)
        )
    neighbourhoods = find_neighbourhoods(searches, threshold, min_recall)
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    n_links, roots = np.zeros_like(ids), ids.copy()
    order = np.lexsort((ids, neighbourhoods))
    for start, stop in pairwise(find_run_offsets(neighbourhoods[order]).tolist()):
        if stop - start > 1:
            members = order[start:stop]
            group_ids = members if is_self_pair else members >= shard_bounds[1][0]
            n_links[members], root_idx = _verify_links(
                matrix[members], group_ids, copies[members], threshold
            )
            roots[members] = ids[members[root_idx]]
    yield pa.record_batch({"id": ids, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def find_neighbourhoods(
    searches: list[ShardSearch], threshold: float, min_recall: float
) -> np.ndarray:
    """Label each row with the lowest row index that ``searches`` connect it to.

    Searches are retried with doubled beam widths, falling back to brute force, until at least
    ``min_recall`` of the sampled queries with ground-truth links have all of those links in their
    neighbourhood.
    """
    neighbourhoods = np.arange(sum(len(search.queries) for search in searches))
    beam_widths = [
        tune_beam_width(search.graph, search.queries, threshold, min_recall)
        for search in searches
    ]
    while True:
        for (graph, first_node, queries, first_query), beam_width in zip(
            searches, beam_widths
        ):
            for query_idx, node_idx in _find_candidate_pairs(
                graph, queries, threshold, beam_width
            ):
                neighbourhoods = _merge_components(
                    neighbourhoods, first_query + query_idx, first_node + node_idx
                )
        recalls = (
            _estimate_link_recall(search, neighbourhoods, threshold)
            for search in searches
        )
        if not any(beam_widths) or min(recalls) >= min_recall:
            return neighbourhoods
        beam_widths = [
            2 * beam_width if beam_width in _BEAM_WIDTHS[:-1] else None
            for beam_width in beam_widths
        ]


def _estimate_link_recall(
    search: ShardSearch, neighbourhoods: np.ndarray, threshold: float
) -> float:
    """Estimate recall per query, not per link, so one dense cluster can't mask other misses."""
    sample_idx = np.random.default_rng(1).permutation(len(search.queries))[
        :_LINK_AUDIT_QUERIES
    ]
    n_linked = n_incomplete = 0
    for query_idx, node_idx in _find_candidate_pairs(
        search.graph, search.queries[sample_idx], threshold, None
    ):
        query_idx = search.first_query + sample_idx[query_idx]
        node_idx = search.first_node + node_idx
        n_linked += len(np.unique(query_idx[query_idx != node_idx]))
        n_incomplete += len(
            np.unique(query_idx[neighbourhoods[query_idx] != neighbourhoods[node_idx]])
        )
    return 1 - n_incomplete / max(n_linked, 1)


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return find_component_roots(len(roots), roots[left], roots[right])[roots]


def _verify_links(
    matrix: np.ndarray, group_ids: np.ndarray, copies: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's count of links across ``group_ids`` and its lowest reachable row."""
    norms = np.linalg.norm(matrix, axis=1)
    n_rows = len(matrix)
    n_links = np.zeros(n_rows, np.int64)
    roots = np.arange(n_rows)
    for block in np.array_split(
        np.arange(n_rows), -(-n_rows * n_rows // _PRODUCTS_PER_BATCH)
    ):
        cosines = matrix[block] @ matrix.T / np.outer(norms[block], norms)
        left, right = np.nonzero(
            (cosines >= threshold) & (group_ids[block, None] < group_ids)
        )
        np.add.at(n_links, block[left], copies[right])
        np.add.at(n_links, right, copies[block[left]])
        roots = _merge_components(roots, block[left], right)
    return n_links, roots


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, threshold: float, min_recall: float
) -> int | None:
    """Return the smallest beam width that passes two recall checks, or ``None`` for brute force.

    A check passes if at least ``min_recall`` of its queries with a brute-force match also find one
    through the index. The first samples real queries. Since few of those may have matches, the
    second uses synthetic queries, each at the similarity threshold from an indexed vector.
    """
    rng = np.random.default_rng(0)
    targets = rng.choice(graph.vectors, _AUDIT_QUERIES)
    noise = rng.standard_normal(targets.shape)
    orthogonal = _normalize_rows(
        noise - targets * (noise * targets).sum(axis=1, keepdims=True)
    )
    boundary_queries = _normalize_rows(
        threshold * targets + np.sqrt(max(1 - threshold**2, 0)) * orthogonal
    )
    query_sets = [
        rng.choice(queries, min(_AUDIT_QUERIES, len(queries)), replace=False),
        boundary_queries,
    ]

    def count_matched_queries(query_set: np.ndarray, beam_width: int | None) -> int:
        return sum(
            len(np.unique(query_idx))
            for query_idx, _ in _find_candidate_pairs(
                graph, query_set, threshold, beam_width
            )
        )

    min_counts = [
        min_recall * count_matched_queries(query_set, None) for query_set in query_sets
    ]
    for beam_width in _BEAM_WIDTHS:
        if all(
            count_matched_queries(query_set, beam_width) >= min_count
            for query_set, min_count in zip(query_sets, min_counts)
        ):
            return beam_width
    return None


def _find_candidate_pairs(
    graph: SmallWorld, queries: np.ndarray, threshold: float, beam_width: int | None
) -> Pairs:
    """Yield matching (query, node) indices by beam search, or by brute force if no width is set."""
    if beam_width:
        for start, nodes, cosines in graph.search(queries, beam_width):
            query_idx, result_idx = np.nonzero(cosines >= threshold - _COSINE_TOLERANCE)
            yield start + query_idx, nodes[query_idx, result_idx]
        return
    batch_size = -(-_PRODUCTS_PER_BATCH // len(graph.vectors))
    for start in range(0, len(queries), batch_size):
        cosines = queries[start : start + batch_size] @ graph.vectors.T
        query_idx, nodes = np.nonzero(cosines >= threshold - _COSINE_TOLERANCE)
        yield start + query_idx, nodes
