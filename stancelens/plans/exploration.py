"""Exploratory analysis of a tweet dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES
from stancelens.functions.opinions import sentiment_display_label, recode_sentiment
from stancelens.functions.tweets import tweet_id
from stancelens.operators import exploration
from stancelens.operators.cleaning import get_valid_labels
from stancelens.operators.counting import count_by
from stancelens.operators.enrichment import with_sentiment
from stancelens.operators.updates import select_listed
from stancelens.plans.inputs import (
    CLEAN_MESSAGES_SQL,
    ENRICHED_SQL,
    OPINION_SQL,
    read_enriched,
)
from stancelens.sources.tables import read_table
from stancelens.workspace import materialize

_MAX_BROADCAST_IDS = 1_000_000


def count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per language code.

    Codes aren't normalised, so ``en``, ``EN`` and null are separate groups.
    """
    return count_by(read_table(spark, data_dir, "tweets"), "lang")


COUNT_BY_LANGUAGE_SQL = "SELECT lang, count(*) AS n FROM tweets GROUP BY lang"


def sentiment_ranking(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Rank sentiment codes by tweet count, for the overall bar chart.

    Unknown codes and tweets without a usable label are included, so ``n`` sums to the tweet total.
    """
    return exploration.rank_sentiments(read_enriched(spark, data_dir), names)


SENTIMENT_RANKING_SQL = f"""
WITH {ENRICHED_SQL}
SELECT sentiment, coalesce({OPINION_SQL}, sentiment::VARCHAR) AS opinion, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, sentiment NULLS LAST)::INT AS position
FROM enriched GROUP BY sentiment
"""


def valid_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, complete label rows per sentiment code to show the class balance."""
    return count_by(
        get_valid_labels(read_table(spark, data_dir, "labeled")), "sentiment"
    )


VALID_LABEL_COUNTS_SQL = f"""
WITH {CLEAN_MESSAGES_SQL} SELECT sentiment, count(*) AS n FROM valid GROUP BY sentiment
"""


def english_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, text and author of every tweet whose language code is exactly ``en``."""
    return exploration.filter_by_language(read_table(spark, data_dir, "tweets"), "en")


ENGLISH_TWEETS_SQL = """
SELECT id_str, full_text, "user".id_str AS user_id FROM tweets WHERE lang = 'en'
"""


def first_english_tweets(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` English tweets with the lowest ids as a preview of the dataset."""
    return exploration.get_first_tweets_in_language(
        read_table(spark, data_dir, "tweets"), "en", n
    )


FIRST_ENGLISH_TWEETS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT row_number() OVER (ORDER BY tweetid, full_text NULLS LAST, user_id NULLS LAST)::INT
       AS position, id_str, full_text, user_id
FROM parsed WHERE lang = 'en' AND tweetid IS NOT NULL QUALIFY position <= 3
"""


def listed_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tweets whose ids are in ``id_list``, for example for manual review.

    Duplicate and unmatched ids in the list have no effect.
    """
    tweets = read_table(spark, data_dir, "tweets").select(
        "id_str", "created_at", "full_text"
    )
    return select_listed(tweets, read_table(spark, data_dir, "id_list"))


LISTED_TWEETS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT id_str, created_at, full_text FROM parsed SEMI JOIN id_list USING (tweetid)
"""


def count_keyword(
    spark: SparkSession, data_dir: str, keyword: str = "climate"
) -> DataFrame:
    """Count the label rows whose raw message contains ``keyword`` as a case-sensitive substring."""
    labeled = read_table(spark, data_dir, "labeled")
    return count_by(labeled.filter(F.col("message").contains(keyword)))


COUNT_KEYWORD_SQL = (
    "SELECT count(*) AS n FROM labeled WHERE contains(message, 'climate')"
)


def describe_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the label table to catch unexpected ranges and nulls early."""
    return exploration.describe(read_table(spark, data_dir, "labeled"))


DESCRIBE_LABELS_SQL = """
SELECT 'tweetid' AS column_name, 'bigint' AS data_type, count(tweetid) AS n, avg(tweetid) AS mean,
       stddev_samp(tweetid::HUGEINT - (SELECT min(tweetid) FROM labeled)) AS stddev,
       min(tweetid)::VARCHAR AS min, max(tweetid)::VARCHAR AS max
FROM labeled
UNION ALL
SELECT 'sentiment', 'int', count(sentiment), avg(sentiment), stddev_samp(sentiment),
       min(sentiment)::VARCHAR, max(sentiment)::VARCHAR
FROM labeled
UNION ALL
SELECT 'message', 'string', count(message), NULL, NULL, min(message), max(message) FROM labeled
"""


def caption_labels(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Return each label with its display label, ``opinion``, and its class name, ``recoded``.

    The two differ only outside the four classes: ``opinion`` falls back to the last of ``names``,
    while ``recoded`` preserves the unknown code.
    """
    sentiment = F.col("sentiment")
    return read_table(spark, data_dir, "labeled").select(
        "tweetid",
        sentiment,
        sentiment_display_label(sentiment, names).alias("opinion"),
        recode_sentiment(sentiment, names).alias("recoded"),
    )


CAPTION_LABELS_SQL = f"""
SELECT tweetid, sentiment, coalesce({OPINION_SQL}, 'news') AS opinion,
       coalesce({OPINION_SQL}, sentiment::VARCHAR) AS recoded
FROM labeled
"""


def spot_check_sample(
    spark: SparkSession, data_dir: str, size: int = 1, seed: int = 0
) -> DataFrame:
    """Randomly sample ``size`` tweets with their sentiment for manual label review.

    Sampling is without replacement and is deterministic for the same seed and data.
    """
    tweets = read_table(spark, data_dir, "tweets").select("id_str", "full_text")
    sample = materialize(exploration.draw_sample(tweets, size, seed))
    labeled = read_table(spark, data_dir, "labeled")
    if size <= _MAX_BROADCAST_IDS:
        sample_ids = F.broadcast(sample.select(tweet_id().alias("tweetid")))
        labeled = labeled.join(sample_ids, "tweetid", "left_semi")
    return with_sentiment(sample, labeled)


def language_sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweets in a language and sentiment cube; ``level`` identifies the grouping set.

    Each row has the tweet count, the exact distinct author count and the count with hashtags.
    """
    return exploration.build_language_cube(read_enriched(spark, data_dir))


LANGUAGE_SENTIMENT_CUBE_SQL = f"""
WITH {ENRICHED_SQL}
SELECT ['both', 'lang', 'sentiment', 'all'][grouping(lang, sentiment) + 1] AS level,
       lang, sentiment, count(*) AS n, count(DISTINCT user_id) AS n_authors,
       count(*) FILTER (n_hashtags > 0) AS n_with_hashtags
FROM enriched GROUP BY CUBE (lang, sentiment)
"""
