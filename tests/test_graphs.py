import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from stancelens.graphs import communities
from stancelens.graphs.components import find_connected_components
from stancelens.graphs.diffusion import solve_fixed_point, compute_pagerank
from stancelens.plans import networks
from stancelens.sources.outputs import Outputs
from stancelens.workspace import materialize, settings
from tests.support import make_label, traffic, tweet, write_tables


def make_retweets(pairs):
    return [
        tweet(n, f"RT @{source}: x", author=retweeter)
        for n, (retweeter, source) in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def pairs():
    """Return (retweeter, source) edges with a hub, duplicates, self-loops and dangling nodes."""
    rng = random.Random(0)
    sources = ["hub"] * 10 + [f"a{n}" for n in range(25)]
    return [(f"a{rng.randrange(20)}", rng.choice(sources)) for _ in range(80)] + [
        ("a1", "a1")
    ]


def test_retweet_influence_matches_exact_pagerank(spark, tmp_path, pairs):
    invalid_tweets = [
        tweet(None, "RT @hub: x", author="no_id"),
        tweet(900, "RT @hub: x", author=None),
    ]
    data_dir = write_tables(tmp_path, tweets=make_retweets(pairs) * 2 + invalid_tweets)
    rows = networks.retweet_influence(spark, data_dir).collect()

    handles = sorted({handle for pair in pairs for handle in pair})
    weights = np.array(
        [[pairs.count((a, b)) * (a != b) for b in handles] for a in handles], float
    )
    in_degrees = weights.sum(axis=0)
    weights[weights.sum(axis=1) == 0] = 1
    transition = (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(handles), 0.15 / len(handles))
    scores = dict(
        zip(
            handles, np.linalg.solve(np.eye(len(handles)) - 0.85 * transition, teleport)
        )
    )
    assert {row.handle: row.n_retweets for row in rows} == dict(
        zip(handles, in_degrees)
    )
    assert {row.handle: row.score for row in rows} == pytest.approx(scores, rel=1e-6)


def test_pagerank_rejects_damping_factor_of_one(spark):
    with pytest.raises(ValueError, match="damping"):
        compute_pagerank(spark.range(0), damping=1)


def test_opinion_propagation_converges_to_exact_fixed_point(spark, tmp_path, pairs):
    author_labels = {f"a{n}": [1, 1, -1][: 1 + n % 3] for n in range(12)} | {
        "a12": [-1],
        "a13": [0, 2],
    }
    posts = [
        (author, code) for author, codes in author_labels.items() for code in codes
    ] + [("alone", 1)]
    tweets = make_retweets(pairs) + [tweet(None, "RT @far: x", author="Away")]
    tweets += [
        tweet(1000 + n, author=author) for n, (author, _) in enumerate(posts)
    ] * 2
    labeled = [make_label(1000 + n, code) for n, (_, code) in enumerate(posts)]
    labeled += [make_label(n, -1) for n in range(len(pairs))]
    data_dir = write_tables(tmp_path, tweets=tweets, labeled=labeled)
    rows = networks.opinion_propagation(spark, data_dir).collect()

    edges = {frozenset(pair) for pair in [*pairs, ("away", "far")]}
    handles = sorted(set().union(*edges))
    coefficients = np.eye(len(handles))
    constants = np.full(len(handles), 0.075)
    anchored = author_labels.keys() - {"a13"}
    for index, handle in enumerate(handles):
        if handle in anchored:
            constants[index] = author_labels[handle].count(1) / len(
                author_labels[handle]
            )
        else:
            is_neighbour = np.array(
                [other != handle and {handle, other} in edges for other in handles]
            )
            coefficients[index] -= 0.85 * is_neighbour / is_neighbour.sum()
    expected = dict(zip(handles, np.linalg.solve(coefficients, constants)))
    assert {row.handle for row in rows if row.anchored} == anchored
    assert {row.handle: row.score for row in rows} == pytest.approx(expected, abs=1e-6)


def test_solve_fixed_point_does_not_collect_values_to_driver(spark):
    n, name_bytes = 2_000, 128

    def hash_id(id_expr):
        return f"sha2(string({id_expr}), 512)"

    ids_df = spark.range(n, numPartitions=1)
    ring_df = ids_df.selectExpr(
        f"{hash_id('id')} origin", f"{hash_id(f'(id + 1) % {n}')} node", "0.1D weight"
    )
    with traffic(spark) as metrics:
        solution_df = solve_fixed_point(
            ring_df, ids_df.selectExpr(f"{hash_id('id')} node", "0.9D value"), 1e-7
        )
    assert [row.value for row in solution_df.collect()] == pytest.approx([1.0] * n)
    assert 0 < metrics["returned"] < 4 * n * name_bytes


def test_connected_components_handles_long_paths(spark):
    shuffled = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(1000, 1600)),
        (7000, 7000),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    assert sorted(roots) == [(n, 0) for n in range(1, 600)] + [
        (n, 1000) for n in range(1001, 1601)
    ]


def test_shared_hub_does_not_merge_communities(spark, tmp_path, out_dir):
    rng = random.Random(0)
    groups = {code: [f"c{code + 1}_{n}" for n in range(12)] for code in (-1, 0, 1)}
    pairs = [
        p
        for group in groups.values()
        for p in combinations(group, 2)
        if rng.random() < 0.6
    ]
    pairs += [(account, "hub") for group in groups.values() for account in group]
    posts = [(account, code) for code, group in groups.items() for account in group]
    tweets = make_retweets(pairs) + [
        tweet(1000 + n, author=post[0]) for n, post in enumerate(posts)
    ]
    labeled = [make_label(1000 + n, post[1]) for n, post in enumerate(posts)]
    data_dir = write_tables(tmp_path, tweets=tweets, labeled=labeled)
    accounts_df = networks.retweet_communities(spark, data_dir, out_dir)
    assignments = dict(accounts_df.select("handle", "community").collect())

    members = defaultdict(set)
    for handle, community in assignments.items():
        members[community].add(handle)
    total_retweets = Counter(assignments[account] for account, _ in pairs)
    internal_retweets = Counter(
        assignments[account]
        for account, source in pairs
        if assignments[account] == assignments[source]
    )
    community_stats = Outputs(spark, out_dir).read("communities").collect()
    assert len(community_stats) == 3
    for row in community_stats:
        assert members[row.community] - {"hub"} == set(groups[row.main_sentiment])
        assert (row.n_accounts, row.n_labeled) == (len(members[row.community]), 12)
        assert (
            row.inside_share
            == internal_retweets[row.community] / total_retweets[row.community]
        )
        assert sorted([row.anti, row.neutral, row.pro, row.news]) == [0, 0, 0, 1]


def test_community_detection_iterates_until_modularity_plateaus(spark, monkeypatch):
    modularity_scores = iter([0.1, 0.2, 0.3, 0.4, 0.401, 0.402, 0.403])
    sweep_calls = []
    monkeypatch.setattr(communities, "_modularity", lambda *_: next(modularity_scores))
    monkeypatch.setattr(
        communities, "_sweep", lambda _, nodes, *args: sweep_calls.append(args) or nodes
    )
    edges = [("a", "b", 1), ("b", "a", 1)]
    communities.find_communities(
        spark.createDataFrame(edges, ["node", "neighbour", "weight"])
    )
    assert len(sweep_calls) == 2 * 7


def test_sweeps_do_not_reshuffle_edge_endpoint_names(spark):
    n, size, name_bytes = 1_000, 5, 1_024
    cliques_df = spark.range(n * size).selectExpr(
        f"id DIV {size} AS a", f"id DIV {size * size} * {size} + id % {size} AS b"
    )
    name_exprs = (
        f"array_join(transform(sequence(1, 8), part -> sha2(part || '-' || {endpoint}, 512)), '')"
        for endpoint in "ab"
    )
    edges_df = (
        cliques_df.filter("a != b")
        .selectExpr(*name_exprs, "1L")
        .toDF("node", "neighbour", "weight")
    )
    edges_df = materialize(edges_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        assignments = dict(communities.find_communities(edges_df).collect())
    assert all(
        assignments[row.node] == assignments[row.neighbour] <= row.node
        for row in edges_df.collect()
    )
    assert len(set(assignments.values())) == n // size
    assert 0 < metrics["shuffled"] < 4 * edges_df.count() * 2 * name_bytes


def test_hub_edge_weights_are_aggregated_across_slices(spark, monkeypatch):
    monkeypatch.setattr("stancelens.graphs.layout._LINKS_PER_SLICE", 2)
    cliques = [[f"{prefix}{n}" for n in range(6)] for prefix in "ab"]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edges += [("hub", "a0", 4), *(("hub", account, 1) for account in cliques[1])]
    edges += [(b, a, weight) for a, b, weight in edges]
    edges_df = spark.createDataFrame(edges, ["node", "neighbour", "weight"])
    expected = {account: clique[0] for clique in cliques for account in clique} | {
        "hub": "b0"
    }
    assert dict(communities.find_communities(edges_df).collect()) == expected
