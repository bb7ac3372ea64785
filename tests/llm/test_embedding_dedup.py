import numpy as np
import pyarrow as pa

from stancelens.llm.embedding_dedup import (
    ShardSearch,
    tune_beam_width,
    find_neighbourhoods,
    find_embedding_groups,
)
from stancelens.llm.hnsw import NO_NODE, SmallWorld
from tests.llm.support import (
    find_connected_components,
    make_embeddings_df,
    records,
    with_clashing_columns,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_recall_at_10_exceeds_90_percent():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(3200, 24))).astype(
        np.float32
    )
    graph = SmallWorld.build(vectors[200:])
    queries = vectors[:200]
    assert [len(layer) for layer in graph.layers] == [3000, 188, 12]
    [(_, nodes, _)] = graph.search(queries, 48)
    nearest = np.argsort(-queries @ graph.vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10]).mean()
                for expected, actual in zip(nearest, nodes)
            ]
        )
        > 0.9
    )


def test_tuning_widens_beam_for_sparse_graph_and_rejects_edgeless_graph():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(3000, 48))).astype(
        np.float32
    )
    default_graph = SmallWorld.build(vectors)
    sparse_graph = SmallWorld.build(vectors, degree=4)
    edgeless_graph = SmallWorld(vectors, [np.full((3000, 8), NO_NODE)])
    beam_widths = [
        tune_beam_width(graph, vectors, 0.9, 0.95)
        for graph in (default_graph, sparse_graph, edgeless_graph)
    ]
    assert beam_widths[0] < beam_widths[1] and beam_widths[2] is None


def test_beam_is_widened_when_search_returns_only_self_matches():
    class TruncatedSearchGraph(SmallWorld):
        def search(self, queries, beam):
            for start, nodes, cosines in super().search(queries, beam):
                limit = 1 if beam < 128 else beam
                yield start, nodes[:, :limit], cosines[:, :limit]

    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    vectors = l2_normalize(
        np.vstack(
            [base_vectors, base_vectors + 0.03 * rng.normal(size=base_vectors.shape)]
        )
    )
    graph = TruncatedSearchGraph(
        vectors.astype("f4"), SmallWorld.build(vectors.astype("f4")).layers
    )
    assert tune_beam_width(graph, graph.vectors, 0.9, 0.98) < 128
    neighbourhoods = find_neighbourhoods(
        [ShardSearch(graph, 0, graph.vectors, 0)], 0.9, 0.98
    )
    assert neighbourhoods.tolist() == [*range(300)] * 2


def test_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(1500, 32)))
    cluster = base_vectors[0] + 0.055 * rng.normal(size=(900, 32))
    near_duplicates = base_vectors[1:200] + 0.08 * rng.normal(size=(199, 32))
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * base_vectors[300] + np.sin(angles) * base_vectors[301]
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            near_duplicates,
            chain,
            [cluster[0]] * 50,
            3 * base_vectors[400:420],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    actual = records(
        find_embedding_groups(embeddings_df, shard_values=40_000).orderBy("vec_id")
    )
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    assert [row["n_links"] for row in actual] == adjacency.sum(axis=1).tolist()
    expected = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert {row["vec_id"]: row["component_id"] for row in actual} == expected
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_handles_edge_case_vectors_and_ids(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [nan, 1],
        [nan, 1],
        [infinity, 0],
    ]
    similar_rows = [
        (20, [1, 0]),
        (21, [1e300, 0]),
        (22, [1e-300]),
        (23, [1, -0.0]),
        (24, [1, 0, 0.1]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (20, [1, 0]),
        (21, None),
        (None, [1, 0]),
        (25, [-1, 0]),
    ]
    groups = find_embedding_groups(
        with_clashing_columns(make_embeddings_df(spark, rows, pa.float64()))
    )
    expected = [(n, 0, n, True) for n in (*range(9), 25)] + [
        (n, 4, 20, n == 20) for n, _ in similar_rows
    ]
    assert sorted(groups.collect()) == sorted(expected)
    assert find_embedding_groups(make_embeddings_df(spark, [])).count() == 0
