"""Count and rank words, phrases, mentions and link hosts for each opinion class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES, CLASSES
from stancelens.functions.opinions import class_total, count_per_class
from stancelens.functions.text import extract_link_hosts, extract_mentions
from stancelens.functions.tweets import tweet_id
from stancelens.operators.cleaning import (
    filter_original_labels,
    explode_clean_tokens,
    get_valid_labels,
)
from stancelens.operators.counting import count_by
from stancelens.operators.enrichment import with_date
from stancelens.operators.spreading import join_lookup, top_per_group
from stancelens.operators.terms import (
    TOP_TERMS,
    count_terms,
    filter_by_class,
    rank_terms,
)


def count_words(words: DataFrame, sentiment: int | str | None = None) -> DataFrame:
    """Count each word from ``extract_clean_words`` per class, optionally for a single class."""
    counts = count_by(filter_by_class(words, sentiment), "sentiment", "word")
    return counts.withColumnRenamed("n", "frequency")


def count_words_and_messages(corpus: DataFrame) -> DataFrame:
    """Compute each word's ``frequency`` and document frequency (``n_messages``) per class."""
    # Emit two arrays per message: all of its tokens, then its distinct tokens.
    token_arrays = F.array("tokens_clean", F.array_distinct("tokens_clean"))
    return (
        filter_by_class(corpus)
        .select("sentiment", F.posexplode(token_arrays).alias("is_distinct", "words"))
        .select("sentiment", "is_distinct", F.explode("words").alias("word"))
        .groupBy("sentiment", "word")
        .agg(
            F.count_if(F.col("is_distinct") == 0).alias("frequency"),
            F.count_if(F.col("is_distinct") == 1).alias("n_messages"),
        )
    )


def rank_words(
    words: DataFrame, k: int = TOP_TERMS, sentiment: int | None = None
) -> DataFrame:
    """Return the top ``k`` words from ``extract_clean_words`` per class, or for ``sentiment`` only."""
    return rank_terms(count_words(words, sentiment), "word", k)


def rank_phrases(corpus: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the ``k`` most frequent bigrams of cleaned tokens per class."""
    bigram = F.concat_ws(" ", F.get("tokens_clean", F.col("place") - 1), "word")
    counts = (
        filter_by_class(corpus)
        .select("*", F.posexplode("tokens_clean").alias("place", "word"))
        .filter(F.col("place") > 0)
        .groupBy("sentiment", bigram.alias("phrase"))
        .agg(F.count("*").alias("frequency"))
    )
    return rank_terms(counts, "phrase", k)


def rank_words_by_month(
    labeled: DataFrame, tweets: DataFrame, stop_words: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Return the top ``k`` words per month and class, using each message's earliest tweet date."""
    tweet_months = (
        with_date(tweets)
        .groupBy(tweet_id().alias("tweetid"))
        .agg(F.trunc(F.min("date"), "month").alias("month"))
        .dropna()
    )
    messages = join_lookup(
        filter_original_labels(filter_by_class(labeled)).distinct(),
        tweet_months,
        "tweetid",
        "inner",
    )
    counts = count_by(
        explode_clean_tokens(messages, stop_words), "month", "sentiment", "word"
    )
    return rank_terms(
        counts.withColumnRenamed("n", "frequency"), "word", k, ["month", "sentiment"]
    )


def rank_distinctive_words(words: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the ``k`` words from ``extract_clean_words`` with the highest lift in each class.

    ``lift`` is the ratio of the word's add-one smoothed rates in the class and in the other three.
    """
    counts = (
        filter_by_class(words).groupBy("word").agg(*count_per_class(F.col("sentiment")))
    )
    totals = counts.select(
        F.struct(
            F.count("*").alias("n_words"),
            F.sum(class_total()).alias("n_tokens"),
            *(F.sum(name).alias(name) for name in CLASS_NAMES),
        )
    )
    per_class = [
        F.struct(
            F.lit(code).alias("sentiment"),
            F.col(name).alias("frequency"),
            (class_total() - F.col(name)).alias("others"),
            F.col("totals")[name].alias("class_tokens"),
        )
        for code, name in CLASSES.items()
    ]
    candidates = (
        counts.withColumn("totals", totals.scalar())
        .select(
            "word", "totals.n_words", "totals.n_tokens", F.inline(F.array(*per_class))
        )
        .filter(F.col("frequency") > 0)
    )
    ratio = (F.col("frequency") + 1) / (F.col("others") + 1)
    smoothed_class_total = F.col("class_tokens") + F.col("n_words")
    smoothed_other_total = F.col("n_tokens") - F.col("class_tokens") + F.col("n_words")
    return top_per_group(candidates, ["sentiment"], [ratio.desc(), "word"], k).select(
        "sentiment",
        "rank",
        "word",
        "frequency",
        "others",
        (ratio * smoothed_other_total / smoothed_class_total).alias("lift"),
    )


def rank_mentions(labeled: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the top ``k`` mentioned handles per class by message count, including retweets."""
    messages = get_valid_labels(
        filter_by_class(labeled).filter(F.col("message").contains("@"))
    )
    counts = count_terms(messages, extract_mentions(F.col("message")), "handle")
    return rank_terms(counts, "handle", k).withColumnRenamed("frequency", "n_messages")


def rank_link_hosts(labeled: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the top ``k`` link hosts per class by message count, with the class's share of each."""
    messages = get_valid_labels(
        filter_by_class(labeled).filter(F.col("message").contains("://"))
    )
    counts = count_terms(messages, extract_link_hosts(F.col("message")), "host")
    share = F.col("frequency") / F.sum("frequency").over(Window.partitionBy("host"))
    ranking = rank_terms(counts.withColumn("class_share", share), "host", k)
    return ranking.withColumnRenamed("frequency", "n_messages")
