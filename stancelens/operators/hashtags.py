"""Usage statistics for individual hashtags by class, time and spelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancelens.classes import ANTI, PRO
from stancelens.functions.aggregates import most_frequent
from stancelens.functions.tweets import author_id, hashtag_count, hashtag_texts
from stancelens.operators.enrichment import with_date
from stancelens.operators.spreading import top_per_group
from stancelens.operators.terms import TOP_TERMS, filter_by_class, rank_terms


def filter_with_hashtags(tweets: DataFrame) -> DataFrame:
    """Return tweets with a non-empty hashtag list."""
    return tweets.filter(hashtag_count() > 0)


def drop_empty_hashtag_rows(tweets: DataFrame) -> DataFrame:
    """Drop tweets with an empty hashtag list. Null lists are treated as unknown and kept."""
    return tweets.filter(~hashtag_count().eqNullSafe(0))


def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """Return a row per hashtag use, with its original ``spelling`` and lower-cased ``hashtag``."""
    return (
        filter_with_hashtags(tweets)
        .withColumn("spelling", F.explode(hashtag_texts()))
        .filter(F.col("spelling").isNotNull())
        .withColumn("hashtag", F.lower("spelling"))
    )


def count_hashtags(enriched: DataFrame) -> DataFrame:
    """Count case-sensitive hashtag occurrences per sentiment, including duplicates."""
    grouped = explode_hashtags(enriched).groupBy(
        "sentiment", F.col("spelling").alias("hashtag")
    )
    return grouped.agg(F.count("*").alias("frequency"))


def rank_hashtags(enriched: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the ``k`` most frequent hashtags in each class."""
    return rank_terms(count_hashtags(filter_by_class(enriched)), "hashtag", k)


def get_distinct_tweet_hashtags(tweets: DataFrame) -> DataFrame:
    """Return distinct pairs of non-null ``id_str`` and lower-cased ``hashtag``."""
    with_id = tweets.filter(F.col("id_str").isNotNull())
    return explode_hashtags(with_id).select("id_str", "hashtag").distinct()


def rank_trending_hashtags(tweets: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return each week's top ``k`` hashtags by week-over-week gain in distinct authors."""
    week_start = F.date_sub("date", F.weekday("date")).alias("week")
    author_counts = (
        explode_hashtags(with_date(tweets).withColumn("user_id", author_id()))
        .filter(F.col("date").isNotNull())
        .groupBy(week_start, "hashtag")
        .agg(F.count_distinct("user_id").alias("n_authors"))
    )
    previous_week = (
        Window.partitionBy("hashtag").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    previous_authors = F.coalesce(F.sum("n_authors").over(previous_week), F.lit(0))
    gains = (
        author_counts.withColumn("previous_authors", previous_authors)
        .withColumn("gain", F.col("n_authors") - F.col("previous_authors"))
        .filter(F.col("gain") > 0)
    )
    return top_per_group(gains, ["week"], [F.desc("gain"), "hashtag"], k).select(
        "week", "rank", "hashtag", "n_authors", "previous_authors", "gain"
    )


def profile_hashtags(enriched: DataFrame) -> DataFrame:
    """Return each lower-cased hashtag's top spelling, use and author counts, date range and lean.

    ``lean`` ranges from -1 (used in anti but no pro tweets) to 1 (used in pro but no anti tweets).
    """
    # Grouping sets compute both aggregations in one pass; per-author rows have a null spelling.
    partial_stats = (
        explode_hashtags(enriched.withColumn("user_id", author_id()))
        .groupingSets(
            [["hashtag", "spelling"], ["hashtag", "user_id"]],
            "hashtag",
            "spelling",
            "user_id",
        )
        .agg(
            F.count("*").alias("n_uses"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count_if(F.col("sentiment") == ANTI).alias("anti"),
            F.count_if(F.col("sentiment") == PRO).alias("pro"),
        )
    )
    has_spelling = F.col("spelling").isNotNull()
    profiles = partial_stats.groupBy("hashtag").agg(
        most_frequent("spelling", F.col("n_uses")).alias("spelling"),
        F.sum(F.when(has_spelling, F.col("n_uses"))).alias("n_uses"),
        F.count("user_id").alias("n_authors"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(F.when(has_spelling, F.col("anti"))).alias("anti"),
        F.sum(F.when(has_spelling, F.col("pro"))).alias("pro"),
    )
    pro, anti = F.col("pro"), F.col("anti")
    return profiles.withColumn("lean", F.try_divide(pro - anti, pro + anti))
