"""Reports on the retweet graph and the hashtag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.graphs import communities, components, diffusion
from stancelens.operators.hashtags import get_distinct_tweet_hashtags
from stancelens.operators.retweets import (
    count_original_tweets_by_class,
    build_retweet_edges,
    build_undirected_edges,
)
from stancelens.operators.spreading import join_lookup
from stancelens.plans.hashtags import TAGGED_TWEETS_SQL
from stancelens.plans.inputs import read_enriched
from stancelens.sources.outputs import Outputs
from stancelens.sources.tables import read_table
from stancelens.workspace import materialize


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by weighted PageRank, so a retweet by an influential account counts more.

    Scores sum to 1. Self-retweets are excluded.
    """
    return diffusion.compute_pagerank(
        build_retweet_edges(read_table(spark, data_dir, "tweets"))
    )


def opinion_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stance of every account in the retweet graph from 0 (anti) to 1 (pro).

    Accounts with a stance in their original tweets are seed nodes, flagged as ``anchored``. Scores
    propagate to the other accounts along undirected retweet edges.
    """
    edges = build_undirected_edges(
        build_retweet_edges(read_table(spark, data_dir, "tweets"))
    )
    return diffusion.propagate_opinions(
        edges, count_original_tweets_by_class(read_enriched(spark, data_dir))
    )


def retweet_communities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect communities in the retweet graph and report the class distribution of each.

    Returns one row per account with its community's statistics: size, share of intra-community
    retweets, and class shares of its members' original tweets. Also writes the assignments to
    ``members`` and the statistics, one row per community, to ``communities``.
    """
    outputs = Outputs(spark, out_dir)
    tweets = read_table(spark, data_dir, "tweets")
    edges = materialize(build_retweet_edges(tweets).filter(F.col("weight") > 0))
    members = outputs.save(
        "members", communities.find_communities(build_undirected_edges(edges))
    )
    class_counts = count_original_tweets_by_class(read_enriched(spark, data_dir))
    stats = outputs.save(
        "communities", communities.describe_communities(members, edges, class_counts)
    )
    return join_lookup(members, stats, "community").select("handle", *stats.columns)


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the hashtag co-occurrence graph.

    Returns each hashtag's ``component``, identified by its minimum hashtag, and component ``size``.
    """
    return components.find_hashtag_components(
        get_distinct_tweet_hashtags(read_table(spark, data_dir, "tweets"))
    )


HASHTAG_COMPONENTS_SQL = f"""
WITH RECURSIVE {TAGGED_TWEETS_SQL},
links AS (
    SELECT DISTINCT a.hashtag, b.hashtag AS other FROM uses AS a JOIN uses AS b USING (id_str)
),
reached AS (
    SELECT hashtag, hashtag AS origin FROM links GROUP BY hashtag HAVING min(other) = hashtag
    UNION
    SELECT other, origin FROM reached JOIN links USING (hashtag) WHERE origin < other
)
SELECT hashtag, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
FROM reached GROUP BY hashtag
"""
