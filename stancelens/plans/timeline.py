"""Sentiment time series reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.operators import timeline
from stancelens.plans.inputs import ENRICHED_SQL, read_enriched
from stancelens.sources.outputs import Outputs


def _read_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.count_by_day(read_enriched(spark, data_dir))


DATED_SQL = f"""
{ENRICHED_SQL},
dated AS (SELECT *, date_trunc('month', date)::DATE AS month FROM classed WHERE date IS NOT NULL)
"""

CLASS_COLUMNS_SQL = """
nullif(count(*) FILTER (sentiment = -1), 0) AS "anti",
nullif(count(*) FILTER (sentiment = 0), 0) AS neutral,
nullif(count(*) FILTER (sentiment = 1), 0) AS pro,
nullif(count(*) FILTER (sentiment = 2), 0) AS news
"""


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweet counts per day and class in long format, sorted by date."""
    return timeline.to_long_series(_read_daily_counts(spark, data_dir), "date")


DAILY_COUNTS_SQL = (
    f"WITH {DATED_SQL} SELECT date, sentiment, count(*) AS n FROM dated GROUP BY ALL"
)


def daily_sentiment_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot daily tweet counts to one column per class, sorted by date, for the daily chart.

    Gaps are not filled: a class with no tweets is null, and a day with no tweets has no row. The
    counts are also written to ``daily_series`` in long format.
    """
    long_counts = Outputs(spark, out_dir).save(
        "daily_series", daily_counts(spark, data_dir)
    )
    return timeline.to_wide_series(long_counts, "date")


DAILY_SENTIMENT_SERIES_SQL = f"""
WITH {DATED_SQL} SELECT date, {CLASS_COLUMNS_SQL} FROM dated GROUP BY date
"""


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweet counts per month and class in long format, sorted by month."""
    return timeline.to_long_series(
        timeline.roll_up_to_months(_read_daily_counts(spark, data_dir)), "month"
    )


MONTHLY_COUNTS_SQL = f"""
WITH {DATED_SQL} SELECT month, sentiment, count(*) AS n FROM dated GROUP BY ALL
"""


def monthly_sentiment_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot monthly tweet counts to one column per class, sorted by month, for the monthly chart.

    Gaps are not filled: a class with no tweets is null, and a month with no tweets has no row. The
    counts are also written to ``monthly_series`` in long format.
    """
    long_counts = Outputs(spark, out_dir).save(
        "monthly_series", monthly_counts(spark, data_dir)
    )
    return timeline.to_wide_series(long_counts, "month")


MONTHLY_SENTIMENT_SERIES_SQL = f"""
WITH {DATED_SQL} SELECT month, {CLASS_COLUMNS_SQL} FROM dated GROUP BY month
"""


def monthly_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's monthly share of tweets, alongside its share in the previous month.

    ``author_share`` weights all authors equally, so it differs from ``share`` when a few accounts
    post most of the tweets.
    """
    return timeline.compute_monthly_shares(read_enriched(spark, data_dir))


MONTHLY_SENTIMENT_SHARES_SQL = f"""
WITH {DATED_SQL},
votes AS (
    SELECT month, user_id, code, count(*) FILTER (sentiment = code) AS n, count(*) AS total
    FROM (SELECT month, user_id, sentiment, unnest([-1, 0, 1, 2]) AS code FROM dated) GROUP BY ALL
),
shares AS (
    SELECT month, code AS sentiment, sum(n)::BIGINT AS n, sum(n) / sum(total) AS share,
           avg(n / total) FILTER (user_id IS NOT NULL) AS author_share
    FROM votes GROUP BY month, code
)
SELECT this.month, this.sentiment, this.n, this.share, earlier.share AS previous_share,
       this.author_share
FROM shares AS this LEFT JOIN shares AS earlier
  ON earlier.sentiment = this.sentiment AND earlier.month = this.month - INTERVAL 1 MONTH
"""


def daily_net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sentiment (pro minus anti tweets) for every calendar day.

    ``net_7d`` is the net count as a share of all tweets in a trailing 7-day window.
    """
    return timeline.compute_net_sentiment(_read_daily_counts(spark, data_dir))


DAILY_NET_SENTIMENT_SQL = f"""
WITH {DATED_SQL},
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM dated
),
days AS (
    SELECT date, count(sentiment) AS n,
           count(*) FILTER (sentiment = 1) - count(*) FILTER (sentiment = -1) AS net
    FROM calendar LEFT JOIN dated USING (date) GROUP BY date
)
SELECT *, (sum(n) OVER week)::BIGINT AS n_7d, sum(net) OVER week / nullif(n_7d, 0) AS net_7d
FROM days WINDOW week AS (ORDER BY date ROWS 6 PRECEDING)
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a class has at least five tweets and at least 3x its prior 28-day mean.

    ``top_hashtag`` is the class's most frequent hashtag that day, which may indicate the cause.
    """
    return timeline.find_spikes(read_enriched(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {DATED_SQL},
days AS (SELECT date, sentiment, count(*) AS n FROM dated GROUP BY ALL),
uses AS (
    SELECT *, count(*) AS n_uses
    FROM (SELECT date, sentiment, unnest(hashtags) AS hashtag FROM dated) GROUP BY ALL
),
leaders AS (
    SELECT date, sentiment, first(hashtag ORDER BY n_uses DESC, hashtag) AS top_hashtag
    FROM uses GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(n), 0) FROM days WHERE sentiment = this.sentiment
               AND date BETWEEN this.date - 28 AND this.date - 1) / 28 AS baseline
    FROM days AS this
)
SELECT * FROM compared LEFT JOIN leaders USING (date, sentiment)
WHERE n >= 5 AND n >= 3 * baseline AND date >= (SELECT min(date) + 28 FROM days)
"""


def keyword_trend(
    spark: SparkSession, data_dir: str, keyword: str = "climate"
) -> DataFrame:
    """Compute the monthly share of each class's tweets containing a keyword (case-insensitive)."""
    has_keyword = F.lower("full_text").contains(keyword.lower())
    return timeline.compute_keyword_shares(
        read_enriched(
            spark,
            data_dir,
            lambda tweets: tweets.withColumn("has_keyword", has_keyword),
        )
    )


KEYWORD_TREND_SQL = f"""
WITH {DATED_SQL}
SELECT month, sentiment, count(*) AS n,
       count(*) FILTER (full_text ILIKE '%climate%') AS n_with_keyword, n_with_keyword / n AS share
FROM dated GROUP BY month, sentiment
"""
