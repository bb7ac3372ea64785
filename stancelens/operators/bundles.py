"""Hashtag co-occurrence analysis. The input is the output of ``get_distinct_tweet_hashtags``."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancelens.operators.counting import count_by, sum_by
from stancelens.operators.spreading import join_lookup
from stancelens.workspace import materialize

CHUNK_SIZE = 256
_PAIR_COLUMNS = ["hashtag_a", "hashtag_b"]


def compute_pair_lift(tweet_tags: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return counts and ``lift`` for each hashtag pair that occurs in at least two tweets.

    A few skewed ids may account for many of the rows and contain most of the hashtags. These long
    lists are never exploded into pairs. They only add to the counts of candidate pairs, which come
    from other tweets or from the intersection of two long lists.
    """
    tweet_tags = materialize(tweet_tags)
    sizes = materialize(_count_hashtags_per_tweet(tweet_tags))
    n_tweets = sizes.count()
    tweet_tags = join_lookup(tweet_tags, _index_long_lists(sizes, chunk_size), "id_str")
    tag_stats = tweet_tags.groupBy("hashtag").agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_list("long_list")).alias("long_lists"),
    )
    tag_stats = materialize(tag_stats.filter(F.col("n") >= 2))
    short_lists = join_lookup(
        tweet_tags.filter(F.col("long_list").isNull()),
        tag_stats,
        "hashtag",
        "left_semi",
    )
    later_lists = F.slice("long_lists", F.col("place") + 2, F.size("long_lists"))
    overlaps = (
        tag_stats.select("*", F.posexplode("long_lists").alias("place", "one"))
        .withColumn("other", F.explode(later_lists))
        .select(F.concat_ws("&", "one", "other").alias("id_str"), "hashtag")
    )
    overlap_pairs = _count_cooccurrences(
        overlaps, _count_hashtags_per_tweet(overlaps), chunk_size
    )
    pairs = _count_cooccurrences(short_lists, sizes, chunk_size).union(
        overlap_pairs.withColumn("n", F.lit(0))
    )
    pairs = sum_by(pairs, *_PAIR_COLUMNS)
    for side in "ab":
        side_stats = tag_stats.toDF(*(f"{name}_{side}" for name in tag_stats.columns))
        pairs = join_lookup(pairs, side_stats, f"hashtag_{side}", "inner")
    n = F.col("n") + F.size(F.array_intersect("long_lists_a", "long_lists_b"))
    lift = F.col("n") * float(n_tweets) / (F.col("n_a").cast("double") * F.col("n_b"))
    return (
        pairs.withColumn("n", n)
        .filter(F.col("n") >= 2)
        .select(*_PAIR_COLUMNS, "n", "n_a", "n_b", lift.alias("lift"))
    )


def _count_hashtags_per_tweet(tweet_tags: DataFrame) -> DataFrame:
    return tweet_tags.groupBy("id_str").agg(F.count("*").alias("size"))


def _index_long_lists(sizes: DataFrame, chunk_size: int) -> DataFrame:
    """Assign a ``long_list`` index to each id whose list is cheaper to intersect than to explode.

    An id qualifies if its hashtag count exceeds both ``chunk_size`` and the number of ids with at
    least as many hashtags. The number of such ids, like the number of distinct sizes, is therefore
    bounded by roughly the square root of the number of tweet-hashtag rows.
    """
    sizes = sizes.filter(F.col("size") > chunk_size)
    running_count = F.sum("n").over(Window.orderBy(F.desc("size")))
    long_sizes = (
        count_by(sizes, "size")
        .withColumn("n", running_count)
        .filter(F.col("n") < F.col("size"))
    )
    list_index = F.monotonically_increasing_id().alias("long_list")
    return materialize(
        join_lookup(sizes, long_sizes, "size", "left_semi").select("id_str", list_index)
    )


def _count_cooccurrences(
    tweet_tags: DataFrame, sizes: DataFrame, chunk_size: int
) -> DataFrame:
    """Return partial counts of hashtag pairs. Summing ``n`` per pair gives its tweet count.

    Each tweet's hashtags are hashed into chunks of about ``chunk_size`` (usually a single chunk),
    and each pair of chunks forms a block. Identical blocks, such as those from retweets, are merged
    before being exploded, and the blocks of a long list are distributed across tasks.
    """
    long_lists = sizes.filter(F.col("size") > chunk_size)
    n_chunks = F.coalesce(F.ceil(F.col("size") / chunk_size), F.lit(1))
    chunked = join_lookup(tweet_tags, long_lists, "id_str").select(
        "id_str",
        "hashtag",
        F.pmod(F.xxhash64("hashtag"), n_chunks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("other"),
    )
    chunk, other_chunk = F.col("own"), F.col("other")
    blocks = (
        chunked.groupBy(
            "id_str", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
        )
        .agg(
            F.sort_array(
                F.collect_list(F.when(chunk <= other_chunk, F.col("hashtag")))
            ).alias("lows"),
            F.sort_array(
                F.collect_list(F.when(chunk > other_chunk, F.col("hashtag")))
            ).alias("highs"),
            F.bool_and(chunk == other_chunk).alias("one_chunk"),
        )
        .groupBy("lows", "highs", "one_chunk")
        .agg(F.count("*").alias("n"))
    )
    later_tags = F.slice("lows", F.col("place") + 2, F.size("lows"))
    paired_tags = F.when(F.col("one_chunk"), later_tags).otherwise(F.col("highs"))
    return (
        blocks.select("*", F.posexplode("lows").alias("place", "hashtag"))
        .select("hashtag", F.explode(paired_tags).alias("partner"), "n")
        .select(F.least("hashtag", "partner"), F.greatest("hashtag", "partner"), "n")
        .toDF(*_PAIR_COLUMNS, "n")
    )


def find_frequent_itemsets(
    tweet_tags: DataFrame,
    max_size: int = 4,
    min_tweets: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_size`` hashtags, with exact counts.

    Each pass extends only the frequent itemsets by one hashtag, in sorted order. Only frequent
    hashtags are collected per tweet; their number is at most the average hashtag count per tweet
    divided by ``min_support``. MLlib's FPGrowth has no itemset size limit and would enumerate all
    subsets of a long campaign tweet.
    """
    tweet_tags = materialize(tweet_tags)
    n_tweets = tweet_tags.select("id_str").distinct().count()
    is_frequent = F.col("n") >= max(min_tweets, math.ceil(n_tweets * min_support))
    frequent_tags = (
        tweet_tags.groupBy("hashtag").agg(F.count("*").alias("n")).filter(is_frequent)
    )
    projections = (
        join_lookup(tweet_tags, frequent_tags, "hashtag", "left_semi")
        .groupBy("id_str")
        .agg(F.sort_array(F.collect_list("hashtag")).alias("rest"))
        .select(
            F.array().cast("array<string>").alias("stem"), "rest", F.lit(1).alias("n")
        )
    )
    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        projections = materialize(_extend_itemsets(projections))
        itemsets = (
            projections.select("stem", F.explode("rest").alias("last"), "n")
            .groupBy("stem", "last")
            .agg(F.sum("n").alias("n"))
            .filter(is_frequent)
        )
        itemsets_by_size.append(
            itemsets.select(
                F.array_append("stem", F.col("last")).alias("hashtags"), "n"
            )
        )
        extensions = itemsets.groupBy("stem").agg(
            F.collect_list("last").alias("viable")
        )
        projections = join_lookup(projections, extensions, "stem", "inner").select(
            "stem", F.sort_array(F.array_intersect("rest", "viable")).alias("rest"), "n"
        )
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        "hashtags",
        F.size("hashtags").alias("size"),
        "n",
        (F.col("n") / n_tweets).alias("support"),
    )


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    """Extend the prefix ``stem`` with each hashtag in ``rest`` and merge identical projections.

    Each projection represents ``n`` tweets containing the prefix ``stem`` and the suffix ``rest``.
    """
    return (
        projections.select("*", F.posexplode("rest").alias("place", "next"))
        .filter(F.col("place") + 1 < F.size("rest"))
        .groupBy(
            F.array_append("stem", F.col("next")).alias("stem"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("n").alias("n"))
    )
