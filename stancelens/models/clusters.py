"""K-means clustering of messages on L2-normalised term frequency vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.functions.aggregates import collect_in_order
from stancelens.functions.opinions import count_per_class
from stancelens.models.vocabulary import (
    MAX_BROADCAST_WORDS,
    MIN_MESSAGES,
    fit_vectorizer,
    build_vocabulary,
    look_up_words,
)
from stancelens.operators.counting import count_by
from stancelens.operators.spreading import top_per_group
from stancelens.operators.terms import TOP_TERMS
from stancelens.workspace import IterationCheckpointer, materialize

_MAX_UNSETTLED_SHARE = 0.01
_MIN_RELATIVE_SIZE = 0.01
_SEEDS_TRIED = 5
_SAME_PLACE = 1e-4


def cluster_messages(
    messages: DataFrame,
    k: int = 10,
    min_messages: int = MIN_MESSAGES,
    seed: int = 0,
    max_shared_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Cluster messages, adding ``vector``, ``cluster`` and ``distance`` to the centroid.

    MLlib computes initial assignments from the most frequent words. Centroids and distances are
    then computed over the full vocabulary using joins, and messages are reassigned until at most
    1% are closer to another centroid. All three columns are null for a message with no
    in-vocabulary words.
    """
    messages = materialize(messages)
    members = _build_unit_vectors(messages, min_messages)
    if members.isEmpty():
        members = members.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    else:
        initial_clusters = _group_by_common_words(
            messages, k, min_messages, seed, max_shared_words
        )
        members = _refine_clusters(
            members.join(initial_clusters, "message_id", "left"), k
        )
    return messages.drop("tokens_clean").join(members, "message_id", "left")


def describe_clusters(clustered: DataFrame, n_words: int = TOP_TERMS) -> DataFrame:
    """Return each cluster's ``size``, message count per class and top ``words`` by weight."""
    clustered = clustered.filter(F.col("cluster").isNotNull())
    top_words = top_per_group(
        _sum_word_weights(clustered), ["cluster"], [F.desc("total"), "word"], n_words
    )
    words = top_words.groupBy("cluster").agg(
        collect_in_order("rank", F.col("word")).alias("words")
    )
    class_counts = clustered.groupBy("cluster").agg(
        F.count("*").alias("size"), *count_per_class(F.col("sentiment"))
    )
    return class_counts.join(words, "cluster")


def _build_unit_vectors(messages: DataFrame, min_messages: int) -> DataFrame:
    """Return ``message_id`` and a sparse unit ``vector`` of (``word``, ``weight``) structs."""
    tokens = messages.select("message_id", F.explode("tokens_clean").alias("word"))
    known_tokens = look_up_words(
        tokens, materialize(build_vocabulary(messages, min_messages)), "n_messages"
    )
    counts = (
        known_tokens.repartition("message_id")
        .groupBy("message_id", "word")
        .agg(F.count("*").alias("weight"))
        .groupBy("message_id")
        .agg(
            F.collect_list(F.struct("word", "weight")).alias("counts"),
            F.sqrt(F.sum(F.pow("weight", 2))).alias("length"),
        )
    )
    scaled = F.transform(
        "counts", lambda c: c.withField("weight", c["weight"] / F.col("length"))
    )
    return materialize(counts.select("message_id", scaled.alias("vector")))


def _group_by_common_words(
    messages: DataFrame, k: int, min_messages: int, seed: int, max_words: int
) -> DataFrame:
    vectorized = fit_vectorizer(messages, min_messages, max_words).transform(messages)
    scaled = Normalizer(inputCol="features", outputCol="point").transform(vectorized)
    has_words = F.size(F.unwrap_udt("point")["indices"]) > 0
    points = materialize(scaled.select("message_id", "point")).filter(has_words)
    kmeans = KMeans(
        featuresCol="point", predictionCol="cluster", k=k, maxIter=100, tol=1e-3
    )
    # Poor initialisation can leave a cluster nearly empty; if so, retry with another seed.
    attempts = {}
    for attempt in range(_SEEDS_TRIED):
        model = kmeans.setSeed(seed + attempt).fit(points)
        assignments = materialize(
            model.transform(points).select("message_id", "cluster")
        )
        sizes = [row.n for row in count_by(assignments, "cluster").collect()]
        attempts[len(sizes), min(sizes)] = assignments
        if len(sizes) == k and min(sizes) >= _MIN_RELATIVE_SIZE * sum(sizes) / k:
            break
    return attempts[max(attempts)]


def _sum_word_weights(members: DataFrame) -> DataFrame:
    terms = members.select("cluster", F.inline("vector"))
    return terms.groupBy("cluster", "word").agg(F.sum("weight").alias("total"))


def _refine_clusters(members: DataFrame, k: int) -> DataFrame:
    """Reassign messages to their nearest centroid until convergence.

    An empty cluster is reseeded with the message farthest from its centroid, along with all
    messages that have the same vector.
    """
    checkpointer = IterationCheckpointer()
    vector_hash = F.xxhash64(F.sort_array("vector"))
    members = checkpointer.hand_on(members)
    while True:
        members = checkpointer.hand_on(_with_centroid_distances(members, k))
        needs_reassignment = ~F.col("nearest").eqNullSafe(F.col("cluster"))
        (
            reassignment_rate,
            has_unassigned,
            used_clusters,
            max_distance,
            farthest_hash,
        ) = members.agg(
            F.avg(needs_reassignment.cast("int")),
            F.bool_or(F.col("cluster").isNull()),
            F.collect_set("cluster"),
            F.max("distance"),
            F.max_by(vector_hash, F.struct("distance", vector_hash)),
        ).first()
        cluster = F.col("nearest")
        empty_clusters = set(range(k)).difference(used_clusters)
        if empty_clusters and max_distance > _SAME_PLACE:
            cluster = F.when(
                vector_hash == farthest_hash, min(empty_clusters)
            ).otherwise(cluster)
        elif reassignment_rate <= _MAX_UNSETTLED_SHARE and not has_unassigned:
            return members.drop("nearest")
        members = members.select("message_id", "vector", cluster.alias("cluster"))


def _with_centroid_distances(members: DataFrame, k: int) -> DataFrame:
    """Add each message's ``distance`` to its assigned centroid and its ``nearest`` cluster."""
    sizes = F.broadcast(members.groupBy("cluster").agg(F.count("*").alias("size")))
    mean = F.col("total") / F.col("size")
    mean_cols = [
        F.sum(F.when(F.col("cluster") == c, mean)).alias(f"mean_{c}") for c in range(k)
    ]
    centroids = materialize(
        _sum_word_weights(members)
        .join(sizes, "cluster", "left")
        .groupBy("word")
        .agg(F.sum("total").alias("total"), *mean_cols)
    )
    squared_norms = centroids.agg(
        *(F.sum(F.pow(f"mean_{c}", 2)) for c in range(k))
    ).first()

    def squared_distance(c: int) -> Column:
        """Return a unit vector's squared distance to centroid ``c``; null for an empty cluster."""
        dot_product = F.coalesce(
            F.sum(F.col("weight") * F.col(f"mean_{c}")), F.lit(0.0)
        )
        return 1 - 2 * dot_product + F.lit(squared_norms[c])

    squared_distances = (
        look_up_words(
            members.select("message_id", F.inline("vector")), centroids, "total"
        )
        .groupBy("message_id")
        .agg(F.array(*map(squared_distance, range(k))).alias("squares"))
    )
    return members.join(squared_distances, "message_id").select(
        *members.columns,
        F.sqrt(F.abs(F.get("squares", F.col("cluster")))).alias("distance"),
        (F.array_position("squares", F.array_min("squares")) - 1)
        .cast("int")
        .alias("nearest"),
    )
