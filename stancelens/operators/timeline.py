"""Sentiment time series.

Tweets are pre-aggregated by period, so every window here runs over calendar days or months and
stays small regardless of tweet volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancelens.classes import ANTI, CLASSES, PRO
from stancelens.functions.aggregates import most_frequent
from stancelens.functions.opinions import class_total, count_per_class
from stancelens.functions.tweets import author_id, hashtag_texts
from stancelens.operators.counting import count_by
from stancelens.operators.terms import filter_by_class


def count_by_day(enriched: DataFrame) -> DataFrame:
    """Count tweets per ``date`` and ``sentiment`` as ``n``, excluding null dates."""
    return count_by(enriched.filter(F.col("date").isNotNull()), "date", "sentiment")


def roll_up_to_months(daily_counts: DataFrame) -> DataFrame:
    """Sum daily counts by ``month``, represented as the first day of the month."""
    month = F.trunc("date", "month").alias("month")
    return daily_counts.groupBy(month, "sentiment").agg(F.sum("n").alias("n"))


def to_long_series(counts: DataFrame, period_col: str) -> DataFrame:
    """Return the counts for the four classes, one row per period and class, in chronological order."""
    return filter_by_class(counts).orderBy(period_col, "sentiment")


def to_wide_series(counts: DataFrame, period_col: str) -> DataFrame:
    """Pivot counts to one column per class, sorted by period. Cells with no tweets are null."""
    class_counts = [
        F.sum(F.when(F.col("sentiment") == code, F.col("n"))).alias(name)
        for code, name in CLASSES.items()
    ]
    return (
        filter_by_class(counts)
        .groupBy(period_col)
        .agg(*class_counts)
        .orderBy(period_col)
    )


def compute_monthly_shares(enriched: DataFrame) -> DataFrame:
    """Compute each class's share of tweets per month, alongside the previous month's share.

    ``author_share`` weights every author equally.
    """
    per_author = (
        filter_by_class(enriched)
        .filter(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"), author_id().alias("user_id"))
        .agg(*count_per_class(F.col("sentiment")))
    )
    has_author = F.col("user_id").isNotNull()
    per_class = [
        F.struct(
            F.lit(code).alias("sentiment"),
            F.sum(name).alias("n"),
            (F.sum(name) / F.sum(class_total())).alias("share"),
            F.avg(F.when(has_author, F.col(name) / class_total())).alias(
                "author_share"
            ),
        )
        for code, name in CLASSES.items()
    ]
    month_index = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("sentiment").orderBy(month_index).rangeBetween(-1, -1)
    )
    previous_share = F.max("share").over(previous_month_window).alias("previous_share")
    return (
        per_author.groupBy("month")
        .agg(F.array(*per_class).alias("classes"))
        .select("month", F.inline("classes"))
        .select("month", "sentiment", "n", "share", previous_share, "author_share")
    )


def compute_net_sentiment(daily_counts: DataFrame) -> DataFrame:
    """Compute daily net sentiment (pro minus anti) and its rolling 7-day mean per tweet.

    Missing dates between the first and last day are filled with zero counts.
    """
    sign = (
        F.when(F.col("sentiment") == PRO, 1)
        .when(F.col("sentiment") == ANTI, -1)
        .otherwise(0)
    )
    active_days = (
        filter_by_class(daily_counts)
        .groupBy(F.col("date").alias("busy_day"))
        .agg(F.sum("n").alias("n"), F.sum(sign * F.col("n")).alias("net"))
    )
    # Fill date gaps: each day with tweets also generates the empty days before the next one.
    gap_end = F.coalesce(
        F.lead("busy_day").over(Window.orderBy("busy_day")) - 1, "busy_day"
    )
    is_active = (F.col("date") == F.col("busy_day")).cast("long")
    gap_filled = (
        active_days.withColumn("gap_end", gap_end)
        .withColumn("date", F.explode(F.sequence("busy_day", "gap_end")))
        .select(
            "date",
            (is_active * F.col("n")).alias("n"),
            (is_active * F.col("net")).alias("net"),
        )
    )
    rolling_window = Window.orderBy("date").rowsBetween(-6, 0)
    return gap_filled.withColumn("n_7d", F.sum("n").over(rolling_window)).withColumn(
        "net_7d", F.try_divide(F.sum("net").over(rolling_window), F.col("n_7d"))
    )


def find_spikes(
    enriched: DataFrame, baseline_days: int = 28, factor: float = 3, min_tweets: int = 5
) -> DataFrame:
    """Find days when a class's tweet count is at least ``factor`` times its trailing mean.

    Each spike includes its top hashtag. Days with fewer than ``baseline_days`` days of history are
    excluded.
    """
    # Each tweet explodes to one row per hashtag (at least one); only the first counts toward n.
    per_hashtag = (
        filter_by_class(enriched)
        .filter(F.col("date").isNotNull())
        .select(
            "date",
            "sentiment",
            F.posexplode_outer(hashtag_texts()).alias("place", "hashtag"),
        )
        .groupBy("date", "sentiment", "hashtag")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n"),
            F.count("hashtag").alias("n_uses"),
        )
    )
    daily_counts = per_hashtag.groupBy("date", "sentiment").agg(
        F.sum("n").alias("n"),
        most_frequent("hashtag", F.col("n_uses")).alias("top_hashtag"),
    )
    date_window = Window.partitionBy("sentiment").orderBy(F.unix_date("date"))
    trailing_sum = F.sum("n").over(date_window.rangeBetween(-baseline_days, -1))
    return (
        daily_counts.withColumn(
            "history", F.datediff("date", F.min("date").over(Window.partitionBy()))
        )
        .withColumn("baseline", F.coalesce(trailing_sum, F.lit(0)) / baseline_days)
        .filter(F.col("history") >= baseline_days)
        .filter((F.col("n") >= min_tweets) & (F.col("n") >= factor * F.col("baseline")))
        .select("date", "sentiment", "n", "baseline", "top_hashtag")
    )


def compute_keyword_shares(flagged: DataFrame) -> DataFrame:
    """Compute the tweet count, ``has_keyword`` count and keyword ``share`` per month and class."""
    return (
        filter_by_class(flagged)
        .filter(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"), "sentiment")
        .agg(F.count("*").alias("n"), F.count_if("has_keyword").alias("n_with_keyword"))
        .withColumn("share", F.col("n_with_keyword") / F.col("n"))
        .orderBy("month", "sentiment")
    )
