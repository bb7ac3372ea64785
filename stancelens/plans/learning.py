"""Machine learning jobs on the text of labelled messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.models import (
    clusters,
    evaluation,
    naive_bayes,
    stance,
    topics,
    tweet_classifier,
    word_vectors,
)
from stancelens.operators.counting import count_by
from stancelens.operators.terms import filter_by_class
from stancelens.plans.inputs import (
    CLEAN_MESSAGES_SQL,
    read_clean_messages,
    read_enriched,
)
from stancelens.sources.outputs import Outputs
from stancelens.workspace import materialize

N_FOLDS = 5


def sentiment_naive_bayes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train naive Bayes on an 80/20 split of the cleaned messages and classify the test set.

    The split is by tweet id, so no tweet appears in both the training and test sets. The weights
    are written to ``model`` and read back for scoring.
    """
    messages = filter_by_class(read_clean_messages(spark, data_dir))
    is_test = F.col("tweetid") % N_FOLDS == 0
    model = Outputs(spark, out_dir).save(
        "model", naive_bayes.train(messages.filter(~is_test))
    )
    return naive_bayes.classify(messages.filter(is_test), model).drop("message_id")


SENTIMENT_NAIVE_BAYES_SQL = f"""
WITH {CLEAN_MESSAGES_SQL},
counts AS (
    SELECT sentiment AS code, word, count(*) AS n FROM words WHERE tweetid % 5 <> 0 GROUP BY ALL
),
classes AS (
    SELECT sentiment AS code, count(*) AS n_messages,
           sum(len(tokens_clean)) + (SELECT count(DISTINCT word) FROM counts) AS total
    FROM corpus WHERE tweetid % 5 <> 0 AND sentiment IN (-1, 0, 1, 2) GROUP BY sentiment
),
trials AS (
    SELECT *, word IN (SELECT word FROM counts) AS known, unnest([-1, 0, 1, 2]) AS code
    FROM words WHERE tweetid % 5 = 0
),
scores AS (
    SELECT tweetid, sentiment, message, code,
           ln(n_messages) + sum(known::INT * ln((coalesce(n, 0) + 1) / total)) AS score
    FROM trials JOIN classes USING (code) LEFT JOIN counts USING (code, word)
    GROUP BY tweetid, sentiment, message, code, n_messages
),
gaps AS (
    SELECT *, score - max(score) OVER (PARTITION BY tweetid, sentiment, message) AS gap FROM scores
)
SELECT tweetid, sentiment, min(code) FILTER (gap > -1e-9) AS predicted,
       1 / sum(exp(gap)) AS probability
FROM gaps
GROUP BY tweetid, sentiment, message
"""


def sentiment_cross_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Run k-fold cross-validation to measure how well the cleaned text predicts sentiment.

    Writes ``predictions``, ``fold_accuracy``, ``confusion_matrix``, and each class's precision and
    recall as ``class_scores``.
    """
    outputs = Outputs(spark, out_dir)
    scored = naive_bayes.cross_validate(
        filter_by_class(read_clean_messages(spark, data_dir)), n_folds
    )
    predictions = outputs.save(
        "predictions", scored.select("tweetid", "sentiment", "fold", "predicted")
    )
    confusion_counts = materialize(
        count_by(predictions, "fold", "sentiment", "predicted")
    )
    outputs.save("fold_accuracy", evaluation.accuracy_per_fold(confusion_counts))
    outputs.save("confusion_matrix", evaluation.confusion_matrix(confusion_counts))
    outputs.save("class_scores", evaluation.class_scores(confusion_counts))
    return predictions


def predict_missing_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a class and ``confidence`` for tweets with no sentiment after the label join.

    Writes ``tweet_model`` and ``predicted_labels``; the manual labels are never modified.
    """
    outputs = Outputs(spark, out_dir)
    enriched = read_enriched(spark, data_dir)
    model = outputs.save("tweet_model", tweet_classifier.train(enriched))
    return outputs.save(
        "predicted_labels", tweet_classifier.predict_unlabeled(enriched, model)
    )


def stance_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression weight per word: positive indicates pro, negative indicates anti.

    Unlike count ratios, the weights control for co-occurring words. The intercept is in the row
    whose word is the empty string.
    """
    return stance.fit_word_weights(read_clean_messages(spark, data_dir))


def message_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Group the cleaned messages into ``k`` clusters by their words, without using labels.

    Writes each cluster's size, highest-weighted words and class counts to ``clusters``, to show how
    clusters align with sentiment.
    """
    clustered = clusters.cluster_messages(
        read_clean_messages(spark, data_dir), k, seed=seed
    )
    Outputs(spark, out_dir).save("clusters", clusters.describe_clusters(clustered))
    return clustered.select("tweetid", "sentiment", "cluster", "distance")


def word_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_topics: int = topics.N_TOPICS,
) -> DataFrame:
    """Extract topics from the cleaned messages and measure their prevalence in each class.

    Returns one row per topic, with its top ten words and its share of each class's words. The
    word-to-topic assignments are written to ``word_topics``.
    """
    messages = materialize(
        read_clean_messages(spark, data_dir).select("sentiment", "tokens_clean")
    )
    assignments = topics.assign_topics(word_vectors.learn_vectors(messages), n_topics)
    stored_assignments = Outputs(spark, out_dir).save("word_topics", assignments)
    topic_summary = topics.describe_topics(stored_assignments, messages)
    return topic_summary.withColumn("words", F.array_join("words", " "))


def similar_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each word's ``k`` nearest neighbours by word vector similarity, for query expansion.

    Covers words that occur in at least five messages and have at least one context word.
    """
    messages = materialize(read_clean_messages(spark, data_dir).select("tokens_clean"))
    return word_vectors.nearest_words(word_vectors.learn_vectors(messages), k)
