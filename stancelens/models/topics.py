"""Topic modelling by clustering word vectors (Sia et al., 2020).

Tweets are too short for LDA, which relies on word co-occurrence within a document. Word vectors
aggregate co-occurrence across all messages first.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES
from stancelens.functions.aggregates import collect_in_order
from stancelens.functions.opinions import class_total, count_per_class
from stancelens.operators.spreading import top_per_group
from stancelens.operators.terms import TOP_TERMS

N_TOPICS = 20

# Controls how much centroid similarity outweighs frequency when ranking a topic's top words.
_CLOSENESS_POWER = 4


def assign_topics(
    vectors: DataFrame, n_topics: int = N_TOPICS, seed: int = 0
) -> DataFrame:
    """Assign a topic to each word in the output of ``learn_vectors``.

    Returns ``word``, ``n_messages``, ``topic`` and ``closeness`` (cosine similarity to the
    topic's centroid).
    """
    if vectors.isEmpty():
        return vectors.select("word", "n_messages").withColumns(
            {"topic": F.lit(0), "closeness": F.lit(1.0)}
        )
    points = vectors.withColumn("features", array_to_vector(F.col("vector")))
    kmeans = KMeans(
        predictionCol="topic", k=n_topics, distanceMeasure="cosine", seed=seed, tol=1e-3
    )
    model = kmeans.fit(points)
    centroids = vectors.sparkSession.createDataFrame(
        [
            (topic, centroid.tolist())
            for topic, centroid in enumerate(model.clusterCenters())
        ],
        "topic int, centre array<double>",
    )
    products = F.zip_with("vector", "centre", lambda a, b: a * b)
    similarity = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return (
        model.transform(points)
        .join(F.broadcast(centroids), "topic")
        .select("word", "n_messages", "topic", similarity.alias("closeness"))
    )


def describe_topics(
    assignments: DataFrame, messages: DataFrame, n_words: int = TOP_TERMS
) -> DataFrame:
    """Return each topic's top ``words``, word count, and overall and per-class weights.

    A weight is the topic's share of the occurrences of all words assigned to a topic.
    """
    salience = F.log1p("n_messages") * F.pow("closeness", _CLOSENESS_POWER)
    top_words = (
        top_per_group(assignments, ["topic"], [salience.desc(), "word"], n_words)
        .groupBy("topic")
        .agg(collect_in_order("rank", F.col("word")).alias("words"))
    )
    counts = (
        messages.select("sentiment", F.explode("tokens_clean").alias("word"))
        .groupBy("word")
        .agg(*count_per_class(F.col("sentiment")))
        .join(assignments, "word")
        .groupBy("topic")
        .agg(
            F.count("*").alias("n_words"),
            *(F.sum(name).alias(name) for name in CLASS_NAMES)
        )
        .withColumn("weight", class_total())
    )
    all_topics = Window.partitionBy()
    shares = (
        F.try_divide(name, F.sum(name).over(all_topics)).alias(name)
        for name in ("weight", *CLASS_NAMES)
    )
    return (
        top_words.join(counts, "topic")
        .select("topic", "words", "n_words", *shares)
        .orderBy("topic")
    )
