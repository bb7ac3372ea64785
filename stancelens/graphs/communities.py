"""Community detection by modularity maximisation, using a parallel variant of the Louvain method.

Plain label propagation would let the labels of a few heavily retweeted accounts dominate the graph.
Modularity penalises community size, so hubs don't merge unrelated groups.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES
from stancelens.functions.aggregates import most_frequent, total
from stancelens.functions.opinions import class_total, majority_class
from stancelens.graphs.layout import Graph, laid_out, aggregate_neighbour_weights
from stancelens.operators.counting import sum_by
from stancelens.operators.spreading import join_lookup, disable_broadcast
from stancelens.workspace import IterationCheckpointer, materialize

# Nodes are updated synchronously. Sweeps alternate between allowing moves only to larger and only
# to smaller communities, which prevents two nodes from swapping without needing randomisation.
_DIRECTIONS = ("larger", "smaller")


def find_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign a ``community`` to every ``handle`` in the output of ``build_undirected_edges``.

    Each level moves nodes between communities and then contracts each community into one node,
    until a level improves modularity by at most ``min_gain``. A final refinement moves individual
    accounts again. Each local-moving phase uses the same convergence threshold. Communities are
    named after their highest-degree member.
    """
    with laid_out(edges) as graph:
        nodes = _optimize_modularity(
            graph, _run_louvain_levels(graph, -1.0, min_gain), min_gain
        ).nodes
    accounts = materialize(
        _with_node_names(graph, nodes).select("name", "degree", "community")
    )
    highest_degree_member = most_frequent("name", F.col("degree"))
    leaders = accounts.groupBy("community").agg(highest_degree_member.alias("leader"))
    with_leaders = join_lookup(accounts, disable_broadcast(leaders), "community")
    return with_leaders.select(
        F.col("name").alias("handle"), F.col("leader").alias("community")
    )


def describe_communities(
    members: DataFrame, edges: DataFrame, opinions: DataFrame
) -> DataFrame:
    """Summarise each community's size, share of internal retweets and class distribution.

    The class columns are fractions of ``n_labeled``, the members' total tweet count from
    ``count_original_tweets_by_class``.
    """
    edges = edges.filter(F.col("account") != F.col("source"))
    membership = disable_broadcast(members)
    edges = join_lookup(edges, membership.toDF("source", "cited"), "source", "inner")
    retweets = join_lookup(
        edges, membership.toDF("account", "community"), "account", "inner"
    ).select(
        "community", "weight", (F.col("cited") == F.col("community")).alias("inside")
    )
    combined = membership.join(opinions, "handle", "left").unionByName(
        retweets, allowMissingColumns=True
    )
    totals = (
        combined.fillna(0)
        .groupBy("community")
        .agg(
            F.count("handle").alias("n_accounts"),
            F.sum("weight").alias("n_retweets"),
            F.sum(F.when(F.col("inside"), F.col("weight")).otherwise(0)).alias(
                "n_inside"
            ),
            *(F.sum(name).alias(name) for name in CLASS_NAMES),
        )
    )
    return totals.select(
        "community",
        "n_accounts",
        "n_retweets",
        F.try_divide("n_inside", "n_retweets").alias("inside_share"),
        class_total().alias("n_labeled"),
        *(F.try_divide(name, class_total()).alias(name) for name in CLASS_NAMES),
        majority_class().alias("main_sentiment"),
    )


class _CommunityAssignment(NamedTuple):
    nodes: DataFrame
    modularity: float


def _run_louvain_levels(
    graph: Graph, modularity: float, min_gain: float
) -> _CommunityAssignment:
    """Optimise from singleton communities, then recurse on the coarsened graph to convergence."""
    singletons = graph.nodes.drop("name").withColumn("community", F.col("node"))
    nodes, new_modularity = _optimize_modularity(
        graph, _CommunityAssignment(singletons, modularity), min_gain
    )
    if new_modularity - modularity <= min_gain:
        return _CommunityAssignment(nodes, new_modularity)
    with laid_out(_map_links_to_communities(graph, nodes)) as coarse_graph:
        coarse_nodes, new_modularity = _run_louvain_levels(
            coarse_graph, new_modularity, min_gain
        )
    membership = disable_broadcast(
        _with_node_names(coarse_graph, coarse_nodes).select("name", "community")
    )
    members = nodes.withColumnRenamed("community", "name")
    return _CommunityAssignment(
        materialize(join_lookup(members, membership, "name").drop("name")),
        new_modularity,
    )


def _with_node_names(graph: Graph, nodes: DataFrame) -> DataFrame:
    return nodes.join(disable_broadcast(graph.nodes.select("node", "name")), "node")


def _optimize_modularity(
    graph: Graph, start: _CommunityAssignment, min_gain: float
) -> _CommunityAssignment:
    """Alternate sweeps until the gain is at most ``min_gain``, and return the best assignment."""
    best, nodes = start, start.nodes
    # Retain the previous assignment's checkpoint, since that assignment may turn out to be best.
    checkpointer = IterationCheckpointer(keep=len(_DIRECTIONS) + 1)
    while True:
        for direction in _DIRECTIONS:
            nodes = checkpointer.hand_on(_sweep(graph, nodes, direction))
        candidate = _CommunityAssignment(nodes, _modularity(graph, nodes))
        if candidate.modularity - best.modularity <= min_gain:
            return max(best, candidate, key=lambda assignment: assignment.modularity)
        best = candidate


def _sweep(graph: Graph, nodes: DataFrame, direction: str) -> DataFrame:
    """Move every node to the eligible neighbouring community with the highest modularity gain."""
    nodes_with_volume = join_lookup(
        nodes, disable_broadcast(_compute_community_volumes(nodes)), "community"
    )
    degree = F.col("degree")
    # A self-loop moves with its node, so it doesn't affect the choice of community.
    edge_weight = F.when(
        F.col("node") != F.col("neighbour"), F.col("weight")
    ).otherwise(0)
    graph = graph._replace(links=graph.links.withColumn("weight", edge_weight))

    def build_sort_key(volume_col: str, community_col: str) -> Column:
        return F.struct(
            F.col(volume_col).alias("volume"), F.col(community_col).alias("community")
        )

    def score_move(volume_col: str, community_col: str, weight: Column) -> Column:
        is_current = F.col(community_col) == F.col("community")
        other_volume = F.col(volume_col) - F.when(is_current, degree).otherwise(0)
        gain = weight - degree * (other_volume / (graph.weight or 1))
        return F.struct(
            gain.alias("gain"),
            is_current.alias("stays"),
            F.col(community_col).alias("to"),
        )

    current_key = build_sort_key("volume", "community")
    target_key = build_sort_key("far_volume", "far_community")
    is_allowed = (
        target_key >= current_key
        if direction == "larger"
        else target_key <= current_key
    )
    move_score = F.when(
        is_allowed, score_move("far_volume", "far_community", F.col("weight"))
    )
    stay_score = score_move("volume", "community", F.lit(0))
    # Only hubs still need comparing across slices, so null out other gains to shrink the shuffle.
    best_move = F.col("best").withField(
        "gain", F.when(F.col("n_slices") > 1, F.col("best.gain"))
    )
    return (
        aggregate_neighbour_weights(graph, nodes_with_volume, "community", "volume")
        .groupBy("node", "slice", "degree", "n_slices")
        .agg(F.max(F.greatest(move_score, stay_score)).alias("best"))
        .groupBy("node", "degree", "n_slices")
        .agg(F.max(best_move)["to"].alias("community"))
    )


def _compute_community_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("community").agg(F.sum("degree").alias("volume"))


def _map_links_to_communities(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Aggregate edges by their endpoints' communities. Intra-community edges become self-loops."""
    edges = aggregate_neighbour_weights(graph, nodes, "community").select(
        "community", "far_community", "weight"
    )
    return sum_by(edges.toDF("node", "neighbour", "weight"), "node", "neighbour")


def _modularity(graph: Graph, nodes: DataFrame) -> float:
    """Compute modularity from exact sums, so the result is independent of data partitioning."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    weight = F.col("weight")
    bidirectional_weight = F.when(node == neighbour, weight).otherwise(2 * weight)
    unique_edges = graph.links.filter(node <= neighbour).withColumn(
        "weight", bidirectional_weight
    )
    neighbour_weights = aggregate_neighbour_weights(
        graph._replace(links=unique_edges), nodes, "community"
    )
    internal_weights = neighbour_weights.filter(
        F.col("community") == F.col("far_community")
    ).select("weight")
    volume = F.col("volume").cast("decimal(18)")
    squared_volumes = _compute_community_volumes(nodes).select(
        (volume * volume).alias("square")
    )
    terms = internal_weights.unionByName(squared_volumes, allowMissingColumns=True)
    internal_total, sum_of_squares = terms.agg(total("weight"), total("square")).first()
    return (internal_total * graph.weight - int(sum_of_squares)) / (
        graph.weight or 1
    ) ** 2
