"""Hashtag reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES
from stancelens.functions.tweets import hashtag_count, joined_hashtags
from stancelens.operators import bundles, hashtags, terms
from stancelens.operators.terms import MAX_CLOUD_TERMS, TOP_TERMS
from stancelens.plans.inputs import ENRICHED_SQL, OPINION_SQL, read_enriched
from stancelens.sources.outputs import Outputs
from stancelens.sources.tables import read_table


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags (case-sensitive) per sentiment, including unknown and null sentiments."""
    return hashtags.count_hashtags(read_enriched(spark, data_dir))


HASHTAG_COUNTS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT sentiment, hashtag, count(*) AS frequency
FROM (SELECT sentiment, unnest(hashtags) AS hashtag FROM enriched) GROUP BY ALL
"""


def top_hashtags(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_TERMS,
    names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Rank the ``k`` most frequent hashtags per class. This is the default report.

    Counts are case-sensitive and cover every occurrence, including retweets. ``names`` are the
    display labels of the four classes.
    """
    return terms.with_opinion(
        hashtags.rank_hashtags(read_enriched(spark, data_dir), k), names
    )


TOP_HASHTAGS_SQL = f"""
SELECT sentiment, {OPINION_SQL} AS opinion, hashtag, frequency,
       row_number() OVER (PARTITION BY sentiment ORDER BY frequency DESC, hashtag)::INT AS rank
FROM ({HASHTAG_COUNTS_SQL}) WHERE sentiment IN (-1, 0, 1, 2) QUALIFY rank <= 10
"""


def hashtag_cloud_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_TERMS,
    names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Compute word cloud weights for each class's top hashtags; the most frequent has ``weight`` 1.

    Each cloud is capped at 50 hashtags. The hashtag-to-frequency maps that word cloud renderers
    expect are written to ``clouds``.
    """
    ranking = hashtags.rank_hashtags(
        read_enriched(spark, data_dir), min(k, MAX_CLOUD_TERMS)
    )
    freq_maps = Outputs(spark, out_dir).save(
        "clouds", terms.build_frequency_maps(ranking, "hashtag")
    )
    return terms.with_opinion(terms.compute_cloud_weights(freq_maps, "hashtag"), names)


HASHTAG_CLOUD_WEIGHTS_SQL = f"""
SELECT sentiment, opinion, hashtag,
       frequency / max(frequency) OVER (PARTITION BY sentiment) AS weight
FROM ({TOP_HASHTAGS_SQL})
"""


def tweets_without_empty_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out tweets with an empty hashtag array.

    Tweets with a null array are kept, with null ``n_hashtags`` and ``hashtags``.
    """
    return hashtags.drop_empty_hashtag_rows(
        read_table(spark, data_dir, "tweets")
    ).select(
        "id_str",
        hashtag_count().alias("n_hashtags"),
        joined_hashtags().alias("hashtags"),
    )


TWEETS_WITHOUT_EMPTY_HASHTAGS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT id_str, n_hashtags::INT AS n_hashtags,
       CASE WHEN n_hashtags > 0 THEN coalesce(array_to_string(hashtags, ' '), '') END AS hashtags
FROM parsed WHERE n_hashtags IS DISTINCT FROM 0
"""


def tweet_hashtag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, sentiment and space-separated hashtags of each tweet that has hashtags."""
    tweets_with_hashtags = hashtags.filter_with_hashtags(read_enriched(spark, data_dir))
    return tweets_with_hashtags.select(
        "id_str", "sentiment", joined_hashtags().alias("hashtags")
    )


TWEET_HASHTAG_LISTS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT id_str, sentiment, coalesce(array_to_string(hashtags, ' '), '') AS hashtags
FROM enriched WHERE n_hashtags > 0
"""


def trending_hashtags(
    spark: SparkSession, data_dir: str, k: int = TOP_TERMS
) -> DataFrame:
    """Rank each week's trending hashtags by week-over-week increase in distinct authors.

    Counting authors instead of occurrences prevents one high-volume account from creating a trend.
    Weeks start on Monday, and hashtags are case-insensitive.
    """
    return hashtags.rank_trending_hashtags(read_table(spark, data_dir, "tweets"), k)


TRENDING_HASHTAGS_SQL = f"""
WITH {ENRICHED_SQL},
weeks AS (
    SELECT date_trunc('week', date)::DATE AS week, lower(spelling) AS hashtag,
           count(DISTINCT user_id) AS n_authors
    FROM (SELECT date, user_id, unnest(hashtags) AS spelling FROM parsed)
    WHERE date IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT this.*, coalesce(earlier.n_authors, 0) AS previous_authors,
           this.n_authors - previous_authors AS gain
    FROM weeks AS this
    LEFT JOIN weeks AS earlier ON earlier.hashtag = this.hashtag AND earlier.week = this.week - 7
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY gain DESC, hashtag)::INT AS rank,
       hashtag, n_authors, previous_authors, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 10
"""


def hashtag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hashtag (case-insensitive): usage and author counts, date range and stance.

    ``spelling`` is its most frequent case variant, and ``lean`` ranges from -1 (anti) to 1
    (pro).
    """
    return hashtags.profile_hashtags(read_enriched(spark, data_dir))


HASHTAG_PROFILES_SQL = f"""
WITH {ENRICHED_SQL},
uses AS (
    SELECT *, count(*) OVER (PARTITION BY written) AS n_written
    FROM (SELECT user_id, date, sentiment, unnest(hashtags) AS written FROM enriched)
)
SELECT lower(written) AS hashtag, first(written ORDER BY n_written DESC, written) AS spelling,
       count(*) AS n_uses, count(DISTINCT user_id) AS n_authors,
       min(date) AS first_day, max(date) AS last_day,
       count(*) FILTER (sentiment = -1) AS "anti", count(*) FILTER (sentiment = 1) AS pro,
       (pro - "anti") / nullif(pro + "anti", 0) AS lean
FROM uses GROUP BY lower(written)
"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtag pairs (case-insensitive) that co-occur in at least two tweets.

    A ``lift`` above 1 means the pair co-occurs more often than expected under independence.
    """
    return bundles.compute_pair_lift(
        hashtags.get_distinct_tweet_hashtags(read_table(spark, data_dir, "tweets"))
    )


TAGGED_TWEETS_SQL = f"""
{ENRICHED_SQL},
uses AS (
    SELECT DISTINCT id_str, lower(spelling) AS hashtag
    FROM (SELECT id_str, unnest(hashtags) AS spelling FROM parsed WHERE id_str IS NOT NULL)
)
"""

HASHTAG_PAIRS_SQL = f"""
WITH {TAGGED_TWEETS_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS reach FROM uses)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b,
       count(*) AS n, a.reach AS n_a, b.reach AS n_b,
       count(*) * (SELECT count(DISTINCT id_str) FROM uses) / (a.reach * b.reach) AS lift
FROM counted AS a JOIN counted AS b ON a.id_str = b.id_str AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.reach, b.reach HAVING count(*) >= 2
"""


def frequent_hashtag_sets(
    spark: SparkSession, data_dir: str, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` hashtags, which can indicate a campaign.

    An itemset must occur in at least three tweets and at least 0.1% of the tweets with hashtags;
    ``support`` is the fraction of tweets with hashtags that contain it.
    """
    tweet_hashtags = hashtags.get_distinct_tweet_hashtags(
        read_table(spark, data_dir, "tweets")
    )
    itemsets = bundles.find_frequent_itemsets(tweet_hashtags, max_size)
    return itemsets.withColumn("hashtags", F.array_join("hashtags", " "))


FREQUENT_HASHTAG_SETS_SQL = f"""
WITH RECURSIVE {TAGGED_TWEETS_SQL},
subsets AS (
    SELECT id_str, [hashtag] AS members FROM uses
    UNION ALL
    SELECT id_str, list_append(members, hashtag) FROM subsets JOIN uses USING (id_str)
    WHERE hashtag > members[-1] AND len(members) < 4
),
counts AS (
    SELECT members, count(*) AS n, (SELECT count(DISTINCT id_str) FROM uses) AS total
    FROM subsets WHERE len(members) >= 2 GROUP BY members
)
SELECT array_to_string(members, ' ') AS hashtags, len(members)::INT AS size, n, n / total AS support
FROM counts WHERE n >= 3 AND n * 1000 >= total
"""
