"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and
the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.operators.spreading import join_lookup
from stancelens.workspace import IterationCheckpointer, materialize


def find_hashtag_components(tweet_hashtags: DataFrame) -> DataFrame:
    """Return each ``hashtag`` with its co-occurrence ``component`` and that component's ``size``.

    Takes the output of ``get_distinct_tweet_hashtags``. Components are named after their minimum
    hashtag. Linking each hashtag to its tweet's minimum hashtag yields the same components as
    linking all pairs.
    """
    tweet_hashtags = materialize(tweet_hashtags)
    min_hashtags = tweet_hashtags.groupBy("id_str").agg(
        F.min("hashtag").alias("lowest")
    )
    roots = find_connected_components(
        join_lookup(tweet_hashtags, min_hashtags, "id_str").select("hashtag", "lowest")
    )
    members = (
        tweet_hashtags.select("hashtag")
        .distinct()
        .join(roots.toDF("hashtag", "root"), "hashtag", "left")
        .select("hashtag", F.coalesce("root", "hashtag").alias("component"))
    )
    sizes = roots.groupBy(F.col("root").alias("component")).agg(
        (F.count("*") + 1).alias("size")
    )
    return join_lookup(members, sizes, "component").select(
        "hashtag", "component", F.coalesce("size", F.lit(1)).alias("size")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has two columns and is treated as undirected.
    """
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.hand_on(
        edges.select(*endpoints).filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.hand_on(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_lookup(edges, _get_min_neighbours(edges).toDF("low", "lowest"), "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), "high")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
