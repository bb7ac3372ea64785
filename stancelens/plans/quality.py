"""Data quality checks to run before relying on the reports."""

from pyspark.sql import DataFrame, SparkSession

from stancelens.operators import quality
from stancelens.plans.inputs import CLEAN_MESSAGES_SQL, ENRICHED_SQL
from stancelens.schemas import LABELED_SCHEMA, TWEETS_SCHEMA
from stancelens.sources.outputs import Outputs
from stancelens.sources.tables import read_checked_table, read_table


def _read_tweets_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tweets"), read_table(spark, data_dir, "labeled")


def collection_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the collection's row counts and label coverage.

    ``ratio`` is the share of distinct labelled ids that have a matching tweet. The tweet reports
    use only those labels.
    """
    return quality.summarize_collection(*_read_tweets_and_labels(spark, data_dir))


COLLECTION_OVERVIEW_SQL = f"""
WITH {ENRICHED_SQL}
SELECT *, n_matched / nullif(n_labeled, 0) AS ratio
FROM (SELECT (SELECT count(*) FROM tweets) AS n_tweets, count(*) AS n_label_rows,
             count(DISTINCT tweetid) AS n_labeled,
             count(DISTINCT tweetid) FILTER (tweetid IN (SELECT tweetid FROM parsed)) AS n_matched
      FROM labeled)
"""


def validate_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate labels and tweets against eight data quality rules and count violations per rule.

    The rules cover nulls, duplicates, unknown sentiment codes, unparseable ids and dates, and
    missing authors and hashtag lists. Invalid rows are written to ``offenders``. The job fails if
    a table does not match its declared schema.
    """
    labeled = read_checked_table(spark, data_dir, "labeled").select(
        *LABELED_SCHEMA.names
    )
    tweets = read_checked_table(spark, data_dir, "tweets").select(*TWEETS_SCHEMA.names)
    violations = Outputs(spark, out_dir).save(
        "offenders", quality.find_rule_violations(tweets, labeled)
    )
    return quality.summarize_rule_violations(tweets, labeled, violations)


VALIDATE_INPUTS_SQL = f"""
WITH {ENRICHED_SQL},
label_flaws AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (tweetid IS NULL OR sentiment IS NULL OR message IS NULL) AS null_field,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labeled)) AS repeated_row,
           count(*) FILTER (sentiment NOT IN (-1, 0, 1, 2)) AS unknown_code
    FROM labeled
),
tweet_flaws AS (
    SELECT count(*) AS n_rows, count(*) - count(tweetid) AS bad_id,
           count(tweetid) - count(DISTINCT tweetid) AS repeated_id,
           count(*) - count(date) AS bad_date, count(*) - count(user_id) AS no_author,
           count(*) - count(n_hashtags) AS no_hashtag_list
    FROM parsed
)
SELECT 'labeled' AS table_name, rule, n_rows, n_bad
FROM label_flaws UNPIVOT (n_bad FOR rule IN (null_field, repeated_row, unknown_code))
UNION ALL
SELECT 'tweets', rule, n_rows, n_bad
FROM tweet_flaws
UNPIVOT (n_bad FOR rule IN (bad_id, repeated_id, bad_date, no_author, no_hashtag_list))
"""


def audit_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tweets that lack a sentiment due to missing, conflicting or duplicate labels.

    Returns one row per integer id, with counts of tweets, label rows and distinct sentiment codes.
    """
    return quality.find_label_join_problems(*_read_tweets_and_labels(spark, data_dir))


AUDIT_LABEL_JOIN_SQL = f"""
WITH {ENRICHED_SQL},
ids AS (SELECT tweetid, count(*) AS n_tweets FROM parsed WHERE tweetid IS NOT NULL GROUP BY tweetid)
SELECT ids.tweetid, n_tweets, count(labeled.tweetid) AS n_labels,
       count(DISTINCT sentiment) AS n_sentiments,
       CASE WHEN n_labels = 0 THEN 'missing' WHEN n_sentiments > 1 THEN 'conflicting'
            ELSE 'repeated' END AS problem
FROM ids LEFT JOIN labeled ON labeled.tweetid = ids.tweetid
GROUP BY ids.tweetid, n_tweets HAVING n_labels <> 1
"""


def coverage_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class distribution of all labels with that of labels matched to a tweet.

    If ``share_matched`` differs from ``share_labeled``, deleted tweets bias the tweet reports.
    """
    return quality.compute_label_coverage(*_read_tweets_and_labels(spark, data_dir))


COVERAGE_BY_SENTIMENT_SQL = f"""
WITH {ENRICHED_SQL},
counts AS (
    SELECT sentiment, count(DISTINCT tweetid) AS n_labeled,
           count(DISTINCT tweetid) FILTER (tweetid IN (SELECT tweetid FROM parsed)) AS n_matched
    FROM labeled WHERE tweetid IS NOT NULL GROUP BY sentiment
)
SELECT *, n_matched / n_labeled AS ratio, n_labeled / sum(n_labeled) OVER () AS share_labeled,
       n_matched / nullif(sum(n_matched) OVER (), 0) AS share_matched
FROM counts
"""


def label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate messages with conflicting labels, as candidates for relabelling.

    ``majority`` is the most frequent class, with ties broken by lowest code, and ``agreement`` is
    its share of the rows.
    """
    return quality.find_label_disagreements(read_table(spark, data_dir, "labeled"))


LABEL_DISAGREEMENTS_SQL = f"""
WITH {CLEAN_MESSAGES_SQL},
votes AS (
    SELECT message, sentiment, count(*) AS votes FROM valid WHERE sentiment IN (-1, 0, 1, 2)
    GROUP BY ALL
)
SELECT message, sum(votes)::BIGINT AS n, count(*)::INT AS n_sentiments,
       first(sentiment ORDER BY votes DESC, sentiment) AS majority,
       max(votes) / sum(votes) AS agreement
FROM votes GROUP BY message HAVING count(*) > 1
"""


def label_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate label reliability per class from messages that were labelled more than once."""
    return quality.compute_label_reliability(read_table(spark, data_dir, "labeled"))


LABEL_RELIABILITY_SQL = f"""
WITH {CLEAN_MESSAGES_SQL},
votes AS (SELECT * FROM valid WHERE sentiment IN (-1, 0, 1, 2)),
seconded AS (
    SELECT a.sentiment AS own, avg((a.sentiment = b.sentiment)::INT) AS share
    FROM votes AS a JOIN votes AS b USING (message)
    WHERE (a.tweetid, a.sentiment) <> (b.tweetid, b.sentiment)
    GROUP BY a.tweetid, a.sentiment, message
)
SELECT sentiment, count(*) FILTER (own = sentiment) AS n_labels,
       avg(share) FILTER (own = sentiment) AS agreement,
       1 - (1 - agreement) * (count(*) - 1) / nullif(count(*) - n_labels, 0) AS alpha
FROM (SELECT *, unnest([-1, 0, 1, 2]) AS sentiment FROM seconded) GROUP BY sentiment
"""
