"""Row-level extracts of intermediate tables, for use in other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.classes import PRO
from stancelens.functions.dates import extract_date_text, parse_posting_timestamp
from stancelens.functions.tweets import tweet_id
from stancelens.operators.cleaning import filter_original_labels, get_valid_labels
from stancelens.operators.enrichment import with_date
from stancelens.operators.exploration import get_first_rows
from stancelens.operators.hashtags import explode_hashtags
from stancelens.operators.terms import filter_by_class
from stancelens.plans.inputs import (
    CLEAN_MESSAGES_SQL,
    ENRICHED_SQL,
    read_clean_words,
    read_enriched,
)
from stancelens.sources.tables import read_table


def preview_labels(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows of the label table, ordered by id."""
    labeled = read_table(spark, data_dir, "labeled")
    return get_first_rows(labeled, [F.col(name) for name in labeled.columns], n)


PREVIEW_LABELS_SQL = """
SELECT row_number() OVER (ORDER BY tweetid, sentiment, message)::INT AS position, *
FROM labeled QUALIFY position <= 3
"""


def labels_of_class(
    spark: SparkSession, data_dir: str, sentiment: int = PRO
) -> DataFrame:
    """Return the label rows for one sentiment class."""
    return filter_by_class(read_table(spark, data_dir, "labeled"), sentiment)


LABELS_OF_CLASS_SQL = "SELECT * FROM labeled WHERE sentiment = 1"


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the label rows and drop incomplete ones."""
    return get_valid_labels(read_table(spark, data_dir, "labeled"))


DISTINCT_LABELS_SQL = f"WITH {CLEAN_MESSAGES_SQL} SELECT * FROM valid"


def original_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, complete label rows, excluding retweets."""
    return filter_original_labels(read_table(spark, data_dir, "labeled")).distinct()


ORIGINAL_MESSAGES_SQL = f"""
WITH {CLEAN_MESSAGES_SQL} SELECT tweetid, sentiment, message FROM stages WHERE tokens[1] <> 'rt'
"""


def tweet_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's numeric id and its parsed posting timestamp, date, year and month."""
    return with_date(read_table(spark, data_dir, "tweets")).select(
        "id_str",
        tweet_id().alias("tweetid"),
        parse_posting_timestamp(F.col("created_at")).alias("posted_at"),
        extract_date_text(F.col("created_at")).alias("date_text"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.trunc("date", "month").alias("month_start"),
    )


TWEET_CALENDAR_SQL = f"""
WITH {ENRICHED_SQL}
SELECT id_str, tweetid, posted_at, created_at[1:11] || created_at[27:56] AS date_text, date,
       year(date)::INT AS year, month(date)::INT AS month,
       date_trunc('month', date)::DATE AS month_start
FROM parsed
"""


def posting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's raw date string, for debugging date parsing."""
    date_text = extract_date_text(F.col("created_at")).alias("date_text")
    return read_table(spark, data_dir, "tweets").select(
        "id_str", "created_at", date_text
    )


POSTING_DAYS_SQL = """
SELECT id_str, created_at, created_at[1:11] || created_at[27:56] AS date_text FROM tweets
"""


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence, in its original case, with the tweet's sentiment."""
    occurrences = explode_hashtags(read_enriched(spark, data_dir))
    return occurrences.select("id_str", "sentiment", F.col("spelling").alias("hashtag"))


HASHTAG_OCCURRENCES_SQL = f"""
WITH {ENRICHED_SQL} SELECT id_str, sentiment, unnest(hashtags) AS hashtag FROM enriched
"""


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence in the cleaned messages."""
    return read_clean_words(spark, data_dir)


WORD_OCCURRENCES_SQL = f"""
WITH {CLEAN_MESSAGES_SQL} SELECT tweetid, sentiment, unnest(tokens_clean) AS word FROM corpus
"""
