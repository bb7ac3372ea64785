"""Enrich tweets with their sentiment and calendar date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.functions.dates import parse_posting_date, parse_posting_timestamp
from stancelens.functions.tweets import tweet_id
from stancelens.operators.spreading import (
    join_lookup,
    repeat_rows,
    with_column_evaluated_once,
)


def build_label_lookup(labeled: DataFrame) -> DataFrame:
    """Return one row per labelled ``tweetid``, with ``n_labels`` and ``sentiment``.

    The sentiment is null unless the id has exactly one label row. Multiple rows, even identical
    ones, indicate that the labels need review.
    """
    return (
        labeled.filter(F.col("tweetid").isNotNull())
        .groupBy("tweetid")
        .agg(F.count("*").alias("n_labels"), F.max("sentiment").alias("sentiment"))
        .withColumn("sentiment", F.when(F.col("n_labels") == 1, F.col("sentiment")))
    )


def join_by_id(tweets: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join tweets to a lookup, which must have one row per ``tweetid`` to avoid fan-out."""
    keyed = tweets.withColumn("_id", tweet_id())
    return join_lookup(
        keyed, lookup.withColumnRenamed("tweetid", "_id"), "_id", how
    ).drop("_id")


def with_sentiment(tweets: DataFrame, labeled: DataFrame) -> DataFrame:
    """Add ``sentiment`` from each tweet's unique label, unless the column already exists."""
    if "sentiment" in tweets.columns:
        return tweets
    return join_by_id(tweets, build_label_lookup(labeled).drop("n_labels"))


def with_date(tweets: DataFrame) -> DataFrame:
    """Add ``date`` as written in ``created_at``, unless the column already exists."""
    if "date" in tweets.columns:
        return tweets
    return tweets.withColumn("date", parse_posting_date(F.col("created_at")))


def filter_timestamped_tweets(tweets: DataFrame) -> DataFrame:
    """Parse ``created_at`` into ``posted_at`` and drop tweets without a valid timestamp."""
    parsed = with_column_evaluated_once(
        tweets, "posted_at", parse_posting_timestamp(F.col("created_at"))
    )
    return parsed.filter(F.col("posted_at").isNotNull())


def enrich(tweets: DataFrame, labeled: DataFrame) -> DataFrame:
    """Add ``date`` and ``sentiment`` to every tweet row. This operation is idempotent."""
    return with_sentiment(with_date(tweets), labeled)


def find_enrichment_problems(enriched: DataFrame) -> DataFrame:
    """Return enriched tweets that lack a date or a unique label, with their ``problems``.

    Labels are checked only if the ``n_labels`` column from ``build_label_lookup`` is present.
    """
    incomplete = enriched.filter(F.col("sentiment").isNull() | F.col("date").isNull())
    problems = [F.when(F.col("date").isNull(), "unreadable_date")]
    if "n_labels" in enriched.columns:
        n_labels = F.col("n_labels")
        problems.append(
            F.when(n_labels.isNull(), "no_label").when(n_labels > 1, "several_labels")
        )
    return incomplete.select(
        "id_str", "created_at", F.array_compact(F.array(*problems)).alias("problems")
    ).filter(F.size("problems") > 0)


def find_unprocessed_rows(df: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the multiset difference of ``df`` and ``processed``, using null-safe equality.

    Equivalent to ``exceptAll``, but avoids replicating a heavily duplicated row in a single task.
    """
    signed_counts = df.withColumn("_copies", F.lit(1)).unionByName(
        processed.select(*df.columns, F.lit(-1).alias("_copies"))
    )
    net_counts = signed_counts.groupBy(*df.columns).agg(
        F.sum("_copies").alias("_copies")
    )
    return repeat_rows(net_counts, "_copies")
