"""Predict the sentiment class of tweets that have no usable label.

Unlike the word reports, the classifier includes retweets, as well as hashtags and handles, which
are strong signals of a tweet's stance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.classes import CLASS_CODES
from stancelens.functions.text import fingerprint, extract_terms
from stancelens.models import naive_bayes
from stancelens.operators.spreading import join_lookup
from stancelens.operators.terms import filter_by_class
from stancelens.workspace import materialize

# Used when there is no training data, in which case all classes are equally likely.
_FALLBACK_PREDICTION = {
    "predicted": min(CLASS_CODES),
    "confidence": 1 / len(CLASS_CODES),
}


def train(enriched: DataFrame) -> DataFrame:
    """Train a naive Bayes model, deduplicating texts per class so viral retweets can't dominate."""
    examples = (
        filter_by_class(enriched).select("sentiment", "full_text").dropna().distinct()
    )
    return naive_bayes.train(
        examples.select("sentiment", _tokens_column()), smoothing=0.3, min_count=2
    )


def predict_unlabeled(enriched: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``predicted`` and ``confidence`` for each distinct id and text without a sentiment.

    Each distinct text is scored once, so duplicates get identical predictions.
    """
    unlabeled = (
        enriched.filter(F.col("sentiment").isNull())
        .select("id_str", "full_text")
        .dropna()
    )
    keyed = materialize(
        unlabeled.distinct().withColumn("message_id", fingerprint("full_text"))
    )
    texts = (
        keyed.select("message_id", "full_text")
        .distinct()
        .select("message_id", _tokens_column())
    )
    return (
        join_lookup(keyed, naive_bayes.classify(texts, model), "message_id")
        .select(
            "id_str", "full_text", "predicted", F.col("probability").alias("confidence")
        )
        .fillna(_FALLBACK_PREDICTION)
    )


def _tokens_column() -> Column:
    return extract_terms(F.col("full_text")).alias("tokens_clean")
