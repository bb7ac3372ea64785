"""Build model vocabularies and join against them at any vocabulary size."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.operators.spreading import join_lookup

MIN_MESSAGES = 5

# Maximum number of words whose weights are broadcast. The remaining words use a shuffle join.
MAX_BROADCAST_WORDS = 1 << 18
_MAX_BROADCAST_WORD_BYTES = 256


def build_vocabulary(
    messages: DataFrame, min_messages: int = MIN_MESSAGES
) -> DataFrame:
    """Return each ``word`` in at least ``min_messages`` messages, with its document frequency."""
    return (
        messages.select(F.explode(F.array_distinct("tokens_clean")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_messages"))
        .filter(F.col("n_messages") >= min_messages)
    )


def fit_vectorizer(
    messages: DataFrame, min_messages: int, max_words: int
) -> CountVectorizerModel:
    """Fit a ``CountVectorizer`` that adds counts of the most frequent words as ``features``."""
    vectorizer = CountVectorizer(
        inputCol="tokens_clean",
        outputCol="features",
        minDF=min_messages,
        vocabSize=max_words,
    )
    return vectorizer.fit(messages)


def look_up_words(
    tokens: DataFrame,
    lookup: DataFrame,
    frequency_col: str,
    on: Sequence[str] = ("word",),
    max_shared: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Inner join tokens with a materialized lookup table that has one row per word.

    Word frequencies are highly skewed. Words with at least 1 / ``max_shared`` of the
    ``frequency_col`` total are broadcast, which limits the broadcast to ``max_shared`` rows. Only
    the tokens of the remaining words are shuffled.
    """
    join_keys = list(on)
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    n_words, total, all_short = lookup.agg(
        F.count("*"), F.sum(frequency_col), F.every(is_short)
    ).first()
    if n_words == 0 or (n_words <= max_shared and all_short):
        return tokens.join(F.broadcast(lookup), join_keys)
    common_words = F.broadcast(
        lookup.filter(is_short & (F.col(frequency_col) >= total / max_shared))
    )
    rare_matches = join_lookup(
        tokens.join(common_words, join_keys, "left_anti"), lookup, join_keys, "inner"
    )
    return tokens.join(common_words, join_keys).unionByName(rare_matches)
