"""Readers for the two base datasets used by reports: enriched tweets and cleaned messages.

Tweet reports cover the tweets that could be fetched, including retweets. Word reports cover all
labelled messages, excluding retweets.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stancelens.functions.tweets import tweet_id
from stancelens.operators.cleaning import clean_messages, extract_clean_words
from stancelens.operators.enrichment import enrich
from stancelens.operators.screening import split_by_bloom_filter
from stancelens.operators.updates import preserve_sentiment_overrides
from stancelens.sources.deliveries import read_stop_words
from stancelens.sources.outputs import Outputs
from stancelens.sources.store import StoredTable
from stancelens.sources.tables import (
    find_changed_keys,
    read_table,
    get_table_fingerprint,
)


def read_enriched(
    spark: SparkSession,
    data_dir: str,
    preprocess: Callable[[DataFrame], DataFrame] = lambda tweets: tweets,
) -> DataFrame:
    """Read the tweets in ``data_dir`` with their date and sentiment.

    A stored ``enriched`` table is reused to skip the join, provided its source tweets and labels
    are unchanged. Without a stored table, ``preprocess`` runs before the join so that it can
    reduce the amount of data shuffled.
    """
    table = Outputs(spark, data_dir).table("enriched")
    if table.exists():
        outdated = is_outdated(table, data_dir)
        return preprocess(
            refresh_enriched(table, data_dir) if outdated else table.read()
        )
    tweets = preprocess(read_table(spark, data_dir, "tweets"))
    return enrich(tweets, read_table(spark, data_dir, "labeled"))


def get_enrichment_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return the combined fingerprint of the current tweet and label tables in ``data_dir``."""
    return "_".join(
        get_table_fingerprint(spark, data_dir, name) for name in ("tweets", "labeled")
    )


def is_outdated(enriched: StoredTable, data_dir: str) -> bool:
    """Return whether ``data_dir`` has tweets or labels changed since ``enriched`` was built."""
    current = get_enrichment_fingerprint(enriched.spark, data_dir)
    stored = enriched.basis() or "_"
    return any(
        new not in ("", old) for new, old in zip(current.split("_"), stored.split("_"))
    )


def refresh_enriched(enriched: StoredTable, data_dir: str) -> DataFrame:
    """Join the current labels to the source tweets, or to the stored tweets if there is no source.

    Sentiment overrides are preserved. If the changed ids are known, unchanged rows skip the join.
    """
    spark, stored = enriched.spark, enriched.read()
    if get_table_fingerprint(spark, data_dir, "tweets"):
        tweets = read_table(spark, data_dir, "tweets")
    else:
        tweets = stored.drop("sentiment", "listed")
    labeled = read_table(spark, data_dir, "labeled")
    has_default_columns = stored.columns == [*tweets.columns, "date", "sentiment"]
    if (
        not has_default_columns
        or (changed_ids := _find_changed_ids(enriched, data_dir)) is None
    ):
        return preserve_sentiment_overrides(enrich(tweets, labeled), stored)
    _, unchanged = split_by_bloom_filter(
        stored.withColumn("tweetid", tweet_id()), changed_ids, "tweetid"
    )
    tweets, _ = split_by_bloom_filter(
        tweets.withColumn("tweetid", tweet_id()), changed_ids, "tweetid"
    )
    labeled, _ = split_by_bloom_filter(labeled, changed_ids, "tweetid")
    return unchanged.drop("tweetid").unionByName(
        enrich(tweets.drop("tweetid"), labeled)
    )


def _find_changed_ids(enriched: StoredTable, data_dir: str) -> DataFrame | None:
    """Return the ids that may be stale in ``enriched``, or ``None`` if it needs a full refresh."""
    spark = enriched.spark
    tweets_fingerprint, _, labels_fingerprint = (enriched.basis() or "").partition("_")
    changed_tweet_ids = find_changed_keys(
        spark, data_dir, "tweets", "id_str", tweets_fingerprint
    )
    changed_label_ids = find_changed_keys(
        spark, data_dir, "labeled", "tweetid", labels_fingerprint
    )
    if (
        changed_tweet_ids is None
        or changed_label_ids is None
        or len(enriched.folders()) > 1
    ):
        return None
    # In this case the stored sentiment came from the tweets' own column, not from the labels.
    if "sentiment" in Outputs(spark, data_dir).read("tweets").columns:
        return None
    return changed_label_ids.union(changed_tweet_ids.select(tweet_id()))


ENRICHED_SQL = r"""
parsed AS (
    SELECT id_str, created_at, lang, full_text, "user".id_str AS user_id,
           lower("user".screen_name) AS account,
           nullif(lower(regexp_extract(full_text, '^RT @(\w+):', 1)), '') AS source,
           TRY_CAST(regexp_extract(id_str, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS tweetid,
           try_strptime(created_at[5:11] || created_at[27:], '%b %d %Y')::DATE AS date,
           timezone('UTC', try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y')) AS posted_at,
           len(entities.hashtags) AS n_hashtags,
           [tag.text FOR tag IN entities.hashtags IF tag.text IS NOT NULL] AS hashtags
    FROM tweets
),
only_labels AS (
    SELECT tweetid, min(sentiment) AS sentiment FROM labeled GROUP BY tweetid HAVING count(*) = 1
),
enriched AS (SELECT * FROM parsed LEFT JOIN only_labels USING (tweetid)),
classed AS (SELECT * FROM enriched WHERE sentiment IN (-1, 0, 1, 2))
"""

OPINION_SQL = """
CASE sentiment WHEN -1 THEN 'anti' WHEN 0 THEN 'neutral' WHEN 1 THEN 'pro' WHEN 2 THEN 'news' END
"""


def read_clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled messages in ``data_dir`` as arrays of cleaned tokens."""
    return clean_messages(
        read_table(spark, data_dir, "labeled"), read_stop_words(spark, data_dir)
    )


def read_clean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled messages in ``data_dir`` as one row per cleaned token."""
    return extract_clean_words(
        read_table(spark, data_dir, "labeled"), read_stop_words(spark, data_dir)
    )


CLEAN_MESSAGES_SQL = r"""
valid AS (
    SELECT DISTINCT tweetid, sentiment, message FROM labeled
    WHERE tweetid IS NOT NULL AND sentiment IS NOT NULL AND message IS NOT NULL
),
tokenized AS (
    SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list,
           CASE WHEN regexp_full_match(message, '[\s\v]+') THEN []
                ELSE regexp_split_to_array(regexp_replace(lower(message), '[\s\v]+$', ''), '[\s\v]')
           END AS tokens
    FROM valid
),
stages AS (
    SELECT *, [t FOR t IN tokens_nostop
               IF t <> '' AND NOT regexp_matches(t, '@[0-z]|#[a-z0-9_]|(https?://|www\.)[^<>"]')]
              AS tokens_clean
    FROM (SELECT *, [t FOR t IN tokens IF NOT list_contains(stop_list, t)] AS tokens_nostop
          FROM tokenized)
),
corpus AS (
    SELECT tweetid, sentiment, message, tokens_clean FROM stages
    WHERE tokens[1] <> 'rt' AND len(tokens_clean) > 0
),
words AS (
    SELECT tweetid, sentiment, message, unnest(tokens_clean) AS word FROM corpus
    WHERE sentiment IN (-1, 0, 1, 2)
)
"""
