"""Retweet graph and cascade analysis. Accounts are identified by lower-cased handles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancelens.functions.opinions import (
    count_per_class,
    majority_class,
    recode_sentiment,
)
from stancelens.functions.text import fingerprint
from stancelens.functions.tweets import (
    author_handle,
    author_id,
    retweet_body,
    retweet_source,
)
from stancelens.operators.counting import count_by
from stancelens.operators.enrichment import filter_timestamped_tweets
from stancelens.operators.spreading import join_lookup, with_column_evaluated_once
from stancelens.operators.terms import filter_by_class
from stancelens.workspace import materialize

_SECONDS_PER_DAY = 86_400


def filter_retweets(tweets: DataFrame) -> DataFrame:
    """Return only retweets, adding the retweeted handle as ``source``."""
    return with_column_evaluated_once(tweets, "source", retweet_source()).filter(
        F.col("source").isNotNull()
    )


def build_retweet_edges(tweets: DataFrame) -> DataFrame:
    """Build edges from ``account`` to the ``source`` it retweeted, weighted by distinct retweet ids.

    Self-retweets are included. ``weight`` is 0 if none of the retweets has an id.
    """
    return (
        filter_retweets(tweets.withColumn("account", author_handle()))
        .groupBy("account", "source")
        .agg(F.count_distinct("id_str").alias("weight"))
        .filter(F.col("account").isNotNull())
    )


def build_undirected_edges(edges: DataFrame) -> DataFrame:
    """Convert ``build_retweet_edges`` output to undirected ``node``, ``neighbour``, ``weight`` rows.

    Self-loops are dropped. Two accounts linked by a retweet either way get one row per direction.
    """
    both_directions = F.array(
        F.struct(F.col("account").alias("node"), F.col("source").alias("neighbour")),
        F.struct(F.col("source").alias("node"), F.col("account").alias("neighbour")),
    )
    return (
        edges.filter(F.col("account") != F.col("source"))
        .select(F.inline(both_directions), "weight")
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )


def count_original_tweets_by_class(enriched: DataFrame) -> DataFrame:
    """Count distinct tweets in each class per ``handle``, excluding retweets."""
    return (
        filter_by_class(enriched)
        .filter(retweet_source().isNull())
        .select(author_handle().alias("handle"), "id_str", "sentiment")
        .dropna()
        .distinct()
        .groupBy("handle")
        .agg(*count_per_class(F.col("sentiment")))
    )


def count_retweets_between_classes(
    edges: DataFrame, class_counts: DataFrame
) -> DataFrame:
    """Count retweets between accounts' majority classes in ``count_original_tweets_by_class``."""
    account_classes = class_counts.select("handle", majority_class().alias("code"))
    edges = join_lookup(
        edges.filter(F.col("weight") > 0),
        account_classes.toDF("account", "from"),
        "account",
    )
    edges = join_lookup(edges, account_classes.toDF("source", "to"), "source")
    class_columns = [
        F.coalesce(recode_sentiment(F.col(end)), F.lit("unknown")).alias(f"{end}_camp")
        for end in ("from", "to")
    ]
    share = F.col("n") / F.sum("n").over(Window.partitionBy("from"))
    retweet_counts = edges.groupBy("from", "to").agg(F.sum("weight").alias("n"))
    return retweet_counts.select(*class_columns, "n", share.alias("share"))


def summarize_cascades(tweets: DataFrame) -> DataFrame:
    """Return the retweet count, author count and timing of each message retweeted at least twice.

    ``half_seconds`` is the time from the first retweet until half of the retweets were posted.
    Retweets are deduplicated by id, keeping the earliest timestamp.
    """
    with_id = tweets.filter(F.col("id_str").isNotNull()).withColumn(
        "user_id", author_id()
    )
    # Parse once and key by a hash, so that only the last join shuffles message text.
    retweets = materialize(
        filter_timestamped_tweets(filter_retweets(with_id))
        .select(
            "source", retweet_body().alias("body"), "id_str", "user_id", "posted_at"
        )
        .withColumn("message", fingerprint("source", "body"))
    )
    earliest_second = F.unix_seconds(F.min("posted_at")).alias("second")
    time_stats = _compute_retweet_time_stats(
        retweets.groupBy("message", "id_str").agg(earliest_second)
    )
    author_counts = retweets.groupBy("message").agg(
        F.count_distinct("user_id").alias("n_authors")
    )
    return (
        time_stats.join(author_counts, "message")
        .join(retweets.select("message", "source", "body").distinct(), "message")
        .select(
            "source",
            "body",
            "n_retweets",
            "n_authors",
            F.timestamp_seconds("first").alias("first_at"),
            F.timestamp_seconds("last").alias("last_at"),
            (F.col("middle") - F.col("first")).alias("half_seconds"),
        )
    )


def _compute_retweet_time_stats(retweets: DataFrame) -> DataFrame:
    """Return ``n_retweets`` and the ``first``, ``middle`` (median) and ``last`` second per message.

    Messages with fewer than two retweets are dropped. To avoid sorting all retweets of a viral
    message, daily counts locate the median day, and its per-second counts locate the median second.
    """
    day = F.floor(F.col("second") / _SECONDS_PER_DAY)
    per_second = count_by(retweets, "message", "second").withColumn("day", day)
    per_day = per_second.groupBy("message", "day").agg(
        F.sum("n").alias("n"),
        F.min("second").alias("first"),
        F.max("second").alias("last"),
    )
    message_window = Window.partitionBy("message")
    median_rank = F.ceil(F.col("n_retweets") / 2)
    contains_median = (F.col("earlier") < median_rank) & (
        median_rank <= F.col("earlier") + F.col("n")
    )
    median_days = (
        per_day.withColumns(
            {
                "earlier": F.sum("n").over(message_window.orderBy("day")) - F.col("n"),
                "n_retweets": F.sum("n").over(message_window),
                "first": F.min("first").over(message_window),
                "last": F.max("last").over(message_window),
            }
        )
        .filter(contains_median & (F.col("n_retweets") >= 2))
        .drop("n")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("message", "day").orderBy("second")
    )
    return (
        per_second.join(median_days, ["message", "day"])
        .withColumn("earlier", F.col("earlier") + running_count - F.col("n"))
        .filter(contains_median)
        .select(
            "message", "n_retweets", "first", F.col("second").alias("middle"), "last"
        )
    )
