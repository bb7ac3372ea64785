"""Tokenise labelled messages and remove retweets, stop words and noise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.functions.aggregates import total
from stancelens.functions.text import (
    fingerprint,
    is_noise,
    is_original,
    remove_noise,
    starts_with_rt,
    tokenize,
)
from stancelens.operators.spreading import join_lookup
from stancelens.schemas import LABELED_SCHEMA

MAX_INLINE_STOP_WORDS = 5_000


def get_valid_labels(labeled: DataFrame) -> DataFrame:
    """Return distinct label rows without nulls. Identical texts with different ids are kept."""
    return labeled.select(*LABELED_SCHEMA.names).dropna().distinct()


def remove_stop_words(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove stop words from the token arrays in ``column``, preserving order and duplicates.

    A list of up to ``max_inline`` stop words is inlined in the query plan as a hash set, which
    avoids a shuffle. Longer lists fall back to a join.
    """
    if (inline_words := _collect_if_small(stop_words, max_inline)) is not None:
        return df.withColumn(
            column, F.filter(column, lambda token: ~token.isin(inline_words))
        )

    keyed = df.withColumn("_tokens", fingerprint(column))
    tokens = keyed.select("_tokens", F.explode(F.array_distinct(column)).alias("word"))
    matches = (
        join_lookup(tokens, stop_words, "word", "left_semi")
        .groupBy("_tokens")
        .agg(F.collect_set("word").alias("_found"))
    )
    matched_words = F.coalesce("_found", F.array())
    filtered_tokens = F.filter(
        column, lambda token: ~F.array_contains(matched_words, token)
    )
    return (
        join_lookup(keyed, matches, "_tokens")
        .withColumn(column, filtered_tokens)
        .select(*df.columns)
    )


def with_clean_tokens(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``tokens_clean``: the tokens of ``message`` that are neither stop words nor noise."""
    tokenized = df.withColumn("tokens_clean", tokenize(F.col("message")))
    without_stop_words = remove_stop_words(tokenized, "tokens_clean", stop_words)
    return without_stop_words.withColumn(
        "tokens_clean", remove_noise(F.col("tokens_clean"))
    )


def filter_original_labels(labeled: DataFrame) -> DataFrame:
    """Drop label rows that contain nulls or are retweets. Duplicates are kept."""
    return (
        labeled.select(*LABELED_SCHEMA.names)
        .dropna()
        .filter(is_original(F.col("message")))
    )


def build_corpus(originals: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``message_id``, ``tweetid``, ``sentiment`` and ``tokens_clean`` for each message.

    Messages with no clean tokens are dropped. ``message_id`` identifies distinct label rows, since
    ``tweetid`` alone is not unique.
    """
    # Exploding drops empty arrays as a filter would, without tokenising each message twice.
    non_empty_tokens = F.filter(
        F.array("tokens_clean"), lambda tokens: F.size(tokens) > 0
    )
    return with_clean_tokens(originals, stop_words).select(
        fingerprint(*LABELED_SCHEMA.names).alias("message_id"),
        "tweetid",
        "sentiment",
        F.explode(non_empty_tokens).alias("tokens_clean"),
    )


def clean_messages(labeled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build the corpus from raw labels, dropping retweets (most rows) before the shuffle."""
    return build_corpus(filter_original_labels(labeled).distinct(), stop_words)


def explode_clean_tokens(
    originals: DataFrame, stop_words: DataFrame, max_inline: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Return one row per clean token, replacing ``message`` with ``word``.

    Prefer this for word counts: row filters use code generation, while array filters are
    interpreted and take about twice as long.
    """
    tokens = originals.withColumn("word", F.explode(tokenize(F.col("message")))).drop(
        "message"
    )
    if (inline_words := _collect_if_small(stop_words, max_inline)) is not None:
        tokens = tokens.filter(~F.col("word").isin(inline_words))
    else:
        tokens = join_lookup(tokens, stop_words, "word", "left_anti").select(
            *tokens.columns
        )
    return tokens.filter(~is_noise(F.col("word")))


def extract_clean_words(labeled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``tweetid``, ``sentiment`` and ``word`` for each token in the labelled corpus."""
    return explode_clean_tokens(filter_original_labels(labeled).distinct(), stop_words)


def words_of(corpus: DataFrame) -> DataFrame:
    """Explode an existing corpus into the same rows that ``extract_clean_words`` returns."""
    return corpus.select(
        "tweetid", "sentiment", F.explode("tokens_clean").alias("word")
    )


def build_token_stages(labeled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each valid label, including retweets, with its tokens after each cleaning step."""
    tokenized = get_valid_labels(labeled).withColumn(
        "tokens", tokenize(F.col("message"))
    )
    without_stop_words = remove_stop_words(
        tokenized.withColumn("tokens_nostop", F.col("tokens")),
        "tokens_nostop",
        stop_words,
    )
    return without_stop_words.select(
        "tweetid",
        "sentiment",
        F.size("tokens").alias("n_tokens"),
        "tokens",
        "tokens_nostop",
        remove_noise(F.col("tokens_nostop")).alias("tokens_clean"),
        starts_with_rt(F.col("message")).alias("is_retweet"),
    )


def compute_cleaning_funnel(labeled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row with the message count after each cleaning stage, using a single scan."""
    distinct_rows = labeled.groupBy(*LABELED_SCHEMA.names).agg(
        F.count("*").alias("copies")
    )
    is_valid = F.col("tweetid").isNotNull() & F.col("sentiment").isNotNull()
    is_valid &= F.col("message").isNotNull()
    is_valid_original = is_valid & is_original(F.col("message"))
    return with_clean_tokens(distinct_rows, stop_words).agg(
        total("copies").alias("n_input"),
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(is_valid_original).alias("n_original"),
        F.count_if(is_valid_original & (F.size("tokens_clean") > 0)).alias("n_clean"),
    )


def _collect_if_small(stop_words: DataFrame, limit: int) -> list[str] | None:
    rows = stop_words.select("word").take(limit + 1)
    return [row.word for row in rows] if len(rows) <= limit else None
