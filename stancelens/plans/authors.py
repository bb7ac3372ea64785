"""Reports on authors and their retweets."""

from pyspark.sql import DataFrame, SparkSession

from stancelens.operators import authors, retweets
from stancelens.operators.originals import match_retweets_to_originals
from stancelens.plans.inputs import ENRICHED_SQL, OPINION_SQL, read_enriched
from stancelens.sources.tables import read_table


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's tweet volume, active period and class distribution.

    Tweets are counted by distinct id, so refetched ones don't inflate a profile.
    """
    return authors.profile_authors(
        read_enriched(spark, data_dir, authors.with_retweet_flag)
    )


AUTHOR_PROFILES_SQL = f"""
WITH {ENRICHED_SQL}
SELECT user_id, count(DISTINCT id_str) AS n_tweets,
       count(DISTINCT id_str) FILTER (starts_with(full_text, 'RT @')) AS n_retweets,
       count(DISTINCT date) AS n_days, min(date) AS first_day, max(date) AS last_day,
       count(DISTINCT id_str) FILTER (sentiment = -1) AS "anti",
       count(DISTINCT id_str) FILTER (sentiment = 0) AS neutral,
       count(DISTINCT id_str) FILTER (sentiment = 1) AS pro,
       count(DISTINCT id_str) FILTER (sentiment = 2) AS news,
       CASE greatest("anti", neutral, pro, news)
            WHEN 0 THEN NULL WHEN "anti" THEN -1 WHEN neutral THEN 0 WHEN pro THEN 1 ELSE 2
       END AS main_sentiment
FROM enriched WHERE user_id IS NOT NULL GROUP BY user_id
"""


def author_opinion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count class transitions between each author's consecutive tweets to measure opinion stability.

    ``share`` is a pair's fraction of all transitions from the same source class.
    """
    return authors.count_sentiment_transitions(read_enriched(spark, data_dir))


AUTHOR_OPINION_CHANGES_SQL = f"""
WITH {ENRICHED_SQL},
steps AS (
    SELECT user_id, sentiment AS to_sentiment,
           lag(sentiment) OVER (PARTITION BY user_id ORDER BY posted_at, tweetid) AS from_sentiment
    FROM (SELECT DISTINCT user_id, tweetid, posted_at, sentiment FROM classed
          WHERE user_id IS NOT NULL AND posted_at IS NOT NULL)
)
SELECT from_sentiment, to_sentiment, count(*) AS n, count(DISTINCT user_id) AS n_authors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_sentiment) AS share
FROM steps WHERE from_sentiment IS NOT NULL GROUP BY from_sentiment, to_sentiment
"""


def author_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = authors.SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each author's posts, splitting on inactivity gaps longer than ``gap_seconds``.

    Threads appear as short, dense sessions and automated accounts as nearly continuous ones.
    """
    return authors.sessionize_posts(read_table(spark, data_dir, "tweets"), gap_seconds)


AUTHOR_SESSIONS_SQL = f"""
WITH {ENRICHED_SQL},
posts AS (
    SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY user_id ORDER BY posted_at) AS pause
    FROM (SELECT DISTINCT user_id, id_str, posted_at FROM parsed)
    WHERE user_id IS NOT NULL AND id_str IS NOT NULL AND posted_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY posted_at) AS session
    FROM posts
)
SELECT user_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS n_tweets
FROM numbered GROUP BY user_id, session
"""


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each class's tweet volume is among its authors."""
    return authors.compute_author_concentration(read_enriched(spark, data_dir))


AUTHOR_CONCENTRATION_SQL = f"""
WITH {ENRICHED_SQL},
ranked AS (
    SELECT sentiment, count(DISTINCT id_str) AS n,
           row_number() OVER (PARTITION BY sentiment ORDER BY count(DISTINCT id_str)) AS rank
    FROM classed WHERE user_id IS NOT NULL GROUP BY sentiment, user_id
)
SELECT sentiment, sum(n)::BIGINT AS n_tweets, count(*) AS n_authors, max(n) / sum(n) AS top_share,
       sum(n) * sum(n) / sum(n * n) AS effective_authors,
       2 * sum(rank * n) / (count(*) * sum(n)) - (count(*) + 1) / count(*) AS gini
FROM ranked GROUP BY sentiment
"""


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cascade reach, duration and speed for each message with at least two retweets.

    Messages are keyed by source handle and text. ``half_seconds`` is the time taken to reach half
    of a message's retweets.
    """
    return retweets.summarize_cascades(read_table(spark, data_dir, "tweets"))


RETWEET_CASCADES_SQL = f"""
WITH {ENRICHED_SQL},
retweets AS (
    SELECT source, full_text[length(source) + 6:] AS body, id_str, user_id, posted_at FROM parsed
    WHERE source IS NOT NULL AND id_str IS NOT NULL AND posted_at IS NOT NULL
),
audiences AS (SELECT source, body, count(DISTINCT user_id) AS n_authors FROM retweets GROUP BY ALL),
spreads AS (
    SELECT source, body, list(posted_at ORDER BY posted_at) AS times
    FROM (SELECT source, body, id_str, min(posted_at) AS posted_at FROM retweets GROUP BY ALL)
    GROUP BY ALL
)
SELECT source, body, len(times) AS n_retweets, n_authors,
       times[1] AS first_at, times[-1] AS last_at,
       date_diff('second', times[1], times[(len(times) + 1) // 2]) AS half_seconds
FROM spreads JOIN audiences USING (source, body) WHERE len(times) >= 2
"""


def retweet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retweets between opinion classes to detect echo chambers.

    Each account gets the most frequent class of its original tweets, or ``unknown`` if it has none.
    """
    edges = retweets.build_retweet_edges(read_table(spark, data_dir, "tweets"))
    return retweets.count_retweets_between_classes(
        edges, retweets.count_original_tweets_by_class(read_enriched(spark, data_dir))
    )


RETWEET_FLOWS_SQL = f"""
WITH {ENRICHED_SQL},
camps AS (
    SELECT account, first({OPINION_SQL} ORDER BY n DESC, sentiment) AS camp
    FROM (SELECT account, sentiment, count(DISTINCT id_str) AS n FROM classed WHERE source IS NULL
          GROUP BY ALL)
    GROUP BY account
),
flows AS (
    SELECT coalesce(own.camp, 'unknown') AS from_camp, coalesce(cited.camp, 'unknown') AS to_camp,
           count(DISTINCT (parsed.account, source, id_str)) AS n
    FROM parsed
    LEFT JOIN camps AS own ON own.account = parsed.account
    LEFT JOIN camps AS cited ON cited.account = source
    WHERE parsed.account IS NOT NULL AND source IS NOT NULL AND id_str IS NOT NULL GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY from_camp) AS share FROM flows
"""


def retweet_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each retweet to its original to recover truncated text and compare their labels.

    The original is the source account's latest non-retweet, posted no later than the retweet, whose
    text matches in full or up to the retweet's ellipsis. Its columns and ``delay_seconds`` are null
    if there is no match.
    """
    return match_retweets_to_originals(read_enriched(spark, data_dir))


RETWEET_ORIGINALS_SQL = rf"""
WITH {ENRICHED_SQL},
retweets AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number, regexp_replace(full_text, '^RT @\w+: ?', '') AS body
    FROM enriched WHERE source IS NOT NULL
),
matches AS (
    SELECT number, o.* FROM retweets r JOIN enriched o ON o.account = r.source
    WHERE o.source IS NULL AND o.id_str IS NOT NULL AND o.posted_at <= r.posted_at
      AND (o.full_text = body OR ends_with(body, '…') AND starts_with(o.full_text, left(body, -1)))
    QUALIFY row_number() OVER (
        PARTITION BY number ORDER BY o.posted_at DESC, o.id_str DESC, o.full_text DESC) = 1
)
SELECT r.id_str, r.source, r.sentiment, o.id_str AS original_id, o.full_text AS original_text,
       o.sentiment AS original_sentiment,
       date_diff('second', o.posted_at, r.posted_at) AS delay_seconds
FROM retweets r LEFT JOIN matches o USING (number)
"""
