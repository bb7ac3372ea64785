"""PageRank and opinion propagation on the retweet graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.operators.counting import sum_by
from stancelens.operators.spreading import join_lookup, disable_broadcast
from stancelens.workspace import IterationCheckpointer, materialize

DAMPING = 0.85
TOLERANCE = 1e-7
_STEPS_PER_PASS = 6
_NEUTRAL_SCORE = 0.5


def compute_pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the retweets received and the weighted PageRank ``score`` of each ``handle``.

    Takes the output of ``build_retweet_edges``. Dangling nodes (accounts that retweet nobody)
    distribute their score uniformly, just like random jumps. That only scales all scores by the
    same factor, so it is omitted from the iteration and accounted for by normalising.
    """
    _check_damping(damping)
    edges = materialize(
        edges.filter((F.col("account") != F.col("source")) & (F.col("weight") > 0))
    )
    endpoints = edges.select(
        F.col("account").alias("node"), F.col("weight").alias("made")
    ).unionByName(
        edges.select(F.col("source").alias("node"), F.col("weight").alias("got")),
        allowMissingColumns=True,
    )
    accounts = materialize(sum_by(endpoints, "node"))
    damped_edges = join_lookup(
        edges, accounts.withColumnRenamed("node", "account"), "account"
    ).select(
        F.col("account").alias("origin"),
        F.col("source").alias("node"),
        (damping * F.col("weight") / F.col("made")).alias("weight"),
    )
    ranks = solve_fixed_point(
        damped_edges, accounts.select("node", F.lit(1.0).alias("value")), tolerance
    )
    return ranks.join(accounts, "node").select(
        F.col("node").alias("handle"),
        F.coalesce("got", F.lit(0)).alias("n_retweets"),
        (F.col("value") / ranks.select(F.sum("value")).scalar()).alias("score"),
    )


def propagate_opinions(
    edges: DataFrame,
    opinions: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute a belief ``score`` in [0, 1] for every ``handle`` from ``build_undirected_edges``.

    Accounts with pro or anti tweets in ``count_original_tweets_by_class`` are seed nodes, marked
    ``anchored`` and fixed at ``pro / (pro + anti)``. Other accounts get a weighted average of their
    neighbours' mean score (with weight ``damping``) and the neutral score.
    """
    _check_damping(damping)
    edges = materialize(edges)
    pro_share = F.try_divide("pro", F.col("pro") + F.col("anti")).alias("stated")
    seed_scores = disable_broadcast(
        opinions.select(F.col("handle").alias("node"), pro_share)
    )
    accounts = materialize(
        edges.groupBy("node")
        .agg(F.count("*").alias("degree"))
        .join(seed_scores, "node", "left")
    )
    unanchored = disable_broadcast(accounts.filter(F.col("stated").isNull()))
    damped_edges = join_lookup(edges, unanchored, "node", "inner").select(
        F.col("neighbour").alias("origin"),
        "node",
        (damping / F.col("degree")).alias("weight"),
    )
    # Centre on the neutral score, so that only seed nodes have a non-zero base value.
    centred_scores = accounts.select(
        "node", (F.col("stated") - _NEUTRAL_SCORE).alias("value")
    ).dropna()
    solution = disable_broadcast(
        solve_fixed_point(damped_edges, centred_scores, tolerance)
    )
    return accounts.join(solution, "node", "left").select(
        F.col("node").alias("handle"),
        F.col("stated").isNotNull().alias("anchored"),
        F.coalesce(
            "stated", F.col("value") + _NEUTRAL_SCORE, F.lit(_NEUTRAL_SCORE)
        ).alias("score"),
    )


def solve_fixed_point(edges: DataFrame, base: DataFrame, tolerance: float) -> DataFrame:
    """Solve ``value(node) = base(node) + sum(weight * value(origin))`` over incoming edges.

    The weights must be damped to ensure convergence. Most nodes have no incoming edges and stay
    constant; their contributions are added once, and only edges among the remaining nodes are
    iterated. Neither edges nor values are collected to the driver.
    """
    edges = materialize(edges)
    target_nodes = disable_broadcast(materialize(edges.select("node").distinct()))
    constant_nodes = base.join(target_nodes, "node", "left_anti")
    constant_terms = _compute_contributions(edges, constant_nodes).unionByName(
        base.join(target_nodes, "node", "left_semi")
    )
    active_edges = join_lookup(
        edges, target_nodes.toDF("origin"), "origin", "left_semi"
    )
    solution = _iterate_until_converged(
        materialize(active_edges),
        materialize(sum_by(constant_terms, "node")),
        tolerance,
    )
    return solution.unionByName(constant_nodes)


def _iterate_until_converged(
    edges: DataFrame, base: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate until no value changes by more than ``tolerance * max(abs(value), 1)``.

    The steps between checkpoints form one query plan, so they reuse a single shuffle of the edges.
    """
    constant_terms = base.withColumn("change", F.lit(0.0))
    state = base.withColumn("change", F.col("value"))
    checkpointer = IterationCheckpointer()
    exceeds_tolerance = F.abs("change") > tolerance * F.greatest(
        F.abs("value"), F.lit(1.0)
    )
    while not state.filter(exceeds_tolerance).isEmpty():
        for _ in range(_STEPS_PER_PASS):
            state = sum_by(
                _compute_contributions(edges, state).unionByName(constant_terms), "node"
            )
        state = checkpointer.hand_on(state)
    return state.drop("change")


def _compute_contributions(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Compute each edge's weighted contribution to its target ``node``, for every value column."""
    contributions = [
        (F.col("weight") * F.col(name)).alias(name)
        for name in node_values.drop("node").columns
    ]
    origin_values = disable_broadcast(node_values.withColumnRenamed("node", "origin"))
    return join_lookup(edges, origin_values, "origin", "inner").select(
        "node", *contributions
    )


def _check_damping(damping: float) -> None:
    if not 0 <= damping < 1:
        raise ValueError(
            f"scores only settle with a damping from 0 to below 1, got {damping}"
        )
