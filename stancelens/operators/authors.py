"""Author activity metrics.

Automated accounts can heavily skew the data, so no single task processes all of an author's rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancelens.functions.opinions import count_per_class, majority_class
from stancelens.functions.tweets import author_id, tweet_id
from stancelens.operators.counting import count_by
from stancelens.operators.enrichment import filter_timestamped_tweets
from stancelens.operators.sequences import slice_in_order, with_neighbours
from stancelens.operators.terms import filter_by_class

SESSION_GAP_SECONDS = 30 * 60


def with_retweet_flag(tweets: DataFrame) -> DataFrame:
    """Add ``is_retweet`` (the text starts with ``RT @``) unless the column already exists."""
    if "is_retweet" in tweets.columns:
        return tweets
    return tweets.withColumn("is_retweet", F.col("full_text").startswith("RT @"))


def profile_authors(enriched: DataFrame) -> DataFrame:
    """Return distinct tweet, retweet and day counts, class counts and majority class per author."""
    # Grouping sets deduplicate each author's tweets and active days in a single pass.
    tweets_and_days = (
        with_retweet_flag(enriched)
        .withColumn("user_id", author_id())
        .filter(F.col("user_id").isNotNull())
        .groupingSets(
            [["user_id", "id_str"], ["user_id", "date"]], "user_id", "id_str", "date"
        )
        .agg(
            F.bool_or("is_retweet").alias("is_retweet"),
            F.max("sentiment").alias("sentiment"),
        )
    )
    is_tweet = F.col("id_str").isNotNull()
    profiles = tweets_and_days.groupBy("user_id").agg(
        F.count("id_str").alias("n_tweets"),
        F.count_if(is_tweet & F.col("is_retweet")).alias("n_retweets"),
        F.count("date").alias("n_days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        *count_per_class(F.when(is_tweet, F.col("sentiment"))),
    )
    return profiles.withColumn("main_sentiment", majority_class())


def count_sentiment_transitions(enriched: DataFrame) -> DataFrame:
    """Count class transitions between each author's consecutive posts, and authors making each."""
    posts = (
        filter_timestamped_tweets(
            filter_by_class(enriched).withColumn("user_id", author_id())
        )
        .select("user_id", "posted_at", tweet_id().alias("tweetid"), "sentiment")
        .dropna()
        .distinct()
    )
    keys = ["user_id"]
    order_cols = ["posted_at", "tweetid"]
    transitions = (
        with_neighbours(
            slice_in_order(posts, keys, order_cols), keys, order_cols, ["sentiment"]
        )
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.sentiment").alias("from_sentiment"),
            F.col("sentiment").alias("to_sentiment"),
        )
        .agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("n_authors"))
    )
    outgoing_total = F.sum("n").over(Window.partitionBy("from_sentiment"))
    return transitions.withColumn("share", F.col("n") / outgoing_total)


def sessionize_posts(
    tweets: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each author's distinct posts into sessions, splitting on gaps over ``gap_seconds``.

    Posts in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated
    by bucket. The rows sorted per author then scale with the time span, not the posting rate.
    """
    posts = (
        filter_timestamped_tweets(tweets.withColumn("user_id", author_id()))
        .select("user_id", "id_str", F.unix_seconds("posted_at").alias("second"))
        .dropna()
        .distinct()
    )
    buckets = posts.groupBy("user_id", F.floor(F.col("second") / gap_seconds)).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.count("*").alias("n"),
    )
    author_window = Window.partitionBy("user_id").orderBy("first")
    is_new_session = F.col("first") - F.lag("last").over(author_window) > gap_seconds
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(author_window))
        .groupBy("user_id", "session")
        .agg(
            F.timestamp_seconds(F.min("first")).alias("started_at"),
            F.timestamp_seconds(F.max("last")).alias("ended_at"),
            F.sum("n").alias("n_tweets"),
        )
        .drop("session")
    )


def compute_author_concentration(enriched: DataFrame) -> DataFrame:
    """Measure how concentrated each class's distinct tweets are among its authors.

    ``top_share`` is the most active author's share. ``effective_authors`` is the number of equally
    active authors that would give the same concentration (inverse Herfindahl index). ``gini`` needs
    authors ranked by activity; the ranks come from an activity histogram to avoid sorting authors.
    """
    per_author = (
        filter_by_class(enriched)
        .groupBy("sentiment", author_id().alias("user_id"))
        .agg(F.count_distinct("id_str").alias("activity"))
        .filter(F.col("user_id").isNotNull())
    )
    n, activity = F.col("n"), F.col("activity")
    mean_rank = (
        F.sum(n).over(Window.partitionBy("sentiment").orderBy(activity)) - (n - 1) / 2
    )
    n_tweets = F.sum(n * activity)
    n_authors = F.sum(n)
    weighted_mean_rank = F.sum(F.col("mean_rank") * n * activity) / n_tweets
    return (
        count_by(per_author, "sentiment", "activity")
        .withColumn("mean_rank", mean_rank)
        .groupBy("sentiment")
        .agg(
            n_tweets.alias("n_tweets"),
            n_authors.alias("n_authors"),
            (F.max(activity) / n_tweets).alias("top_share"),
            (n_tweets**2 / F.sum(n * activity**2)).alias("effective_authors"),
            ((2 * weighted_mean_rank - 1) / n_authors - 1).alias("gini"),
        )
    )
