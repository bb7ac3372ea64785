"""Graph representation for iterative algorithms: integer node ids and pre-partitioned edges.

To avoid skew, a hub's edges are salted into slices across partitions, and the hub's state is
replicated to each slice. This keeps task size independent of hub degree.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.functions.aggregates import total
from stancelens.operators.counting import sum_by
from stancelens.operators.spreading import join_lookup, disable_broadcast
from stancelens.workspace import cached, materialize

_LINKS_PER_SLICE = 1_000
_MIN_LINKS_PER_TASK = 20_000
_MAX_LINKS_PER_TASK = 500_000


class Graph(NamedTuple):
    """A graph whose ``nodes`` have a ``name``, id ``node``, weighted ``degree`` and ``n_slices``.

    Node ids sort in the same order as names. ``weight`` is the sum of all degrees.
    """

    nodes: DataFrame
    links: DataFrame
    weight: int
    n_partitions: int


@contextmanager
def laid_out(links: DataFrame) -> Iterator[Graph]:
    """Yield a ``Graph`` with partitioned, cached edges.

    ``links`` has ``node``, ``neighbour`` and ``weight``, and lists each edge in both directions.
    """
    links = materialize(links)
    degrees = links.groupBy(F.col("node").alias("name")).agg(
        F.sum("weight").alias("degree"), F.count("*").alias("n_links")
    )
    n_slices = F.ceil(F.col("n_links") / _LINKS_PER_SLICE)
    node_cols = {"node": F.monotonically_increasing_id(), "n_slices": n_slices}
    nodes = materialize(degrees.orderBy("name").withColumns(node_cols))
    n_links, weight = nodes.agg(total("n_links"), total("degree")).first()
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    effective_parallelism = min(parallelism, n_links // _MIN_LINKS_PER_TASK)
    n_partitions = max(2, effective_parallelism, n_links // _MAX_LINKS_PER_TASK + 1)

    node_lookup = disable_broadcast(nodes.select("name", "node", "n_slices"))
    links = links.withColumnsRenamed({"node": "near", "neighbour": "far"})
    links = join_lookup(
        links, node_lookup.toDF("far", "neighbour", "far_slices"), "far", "inner"
    )
    links = join_lookup(
        links, node_lookup.toDF("near", "node", "n_slices"), "near", "inner"
    )
    links = links.select(
        "node", "n_slices", "neighbour", _assign_slice("node", "far_slices"), "weight"
    )
    # Sorting by node improves compression of the messages sent along the edges.
    links = links.repartition(n_partitions, "neighbour", "slice").sortWithinPartitions(
        "node"
    )
    with cached(links):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        links.count()
        yield Graph(nodes.drop("n_links"), links, weight, n_partitions)


def aggregate_neighbour_weights(
    graph: Graph, states: DataFrame, *group_cols: str
) -> DataFrame:
    """Join each node's row in ``states`` with its total edge ``weight`` per neighbour group.

    Neighbours are grouped by ``group_cols``, which are returned as ``far_NAME``. ``states`` has one
    row per ``node``, including ``n_slices``. The messages are shuffled but the cached edges are
    not, and the result is partitioned by ``node`` and ``slice``.
    """
    replicas = states.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    replicas = replicas.repartition(graph.n_partitions, "node", "slice").hint(
        "shuffle_hash"
    )
    neighbour_cols = [f"far_{name}" for name in group_cols]
    neighbours = replicas.select("node", "slice", *group_cols).toDF(
        "neighbour", "slice", *neighbour_cols
    )
    messages = graph.links.join(neighbours, ["neighbour", "slice"])
    messages = messages.withColumn(
        "slice", _assign_slice(neighbour_cols[0], "n_slices")
    )
    keys = ["node", "slice", *neighbour_cols]
    is_hub = F.col("n_slices") > 1
    # Most of a hub's neighbours may be in one group, so pre-aggregate in each task to avoid skew.
    hub_messages = sum_by(messages.filter(is_hub).select(*keys, "weight"), *keys)
    all_messages = (
        messages.filter(~is_hub).select(*keys, "weight").unionByName(hub_messages)
    )
    totals = sum_by(
        all_messages.repartition(graph.n_partitions, "node", "slice"), *keys
    )
    return totals.join(replicas, ["node", "slice"])


def _assign_slice(hash_col: str, n_slices_col: str) -> Column:
    return F.pmod(F.xxhash64(hash_col), F.col(n_slices_col)).alias("slice")
