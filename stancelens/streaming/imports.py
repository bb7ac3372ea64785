"""Streaming ingestion of fetched tweets as JSON lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.functions.dates import parse_posting_date
from stancelens.functions.tweets import author_id
from stancelens.operators.updates import latest_fetches
from stancelens.sources.tweet_lines import loaded_tweets, parse_lines, unloaded_lines
from stancelens.streaming.job import StreamJob


class TweetImportStream(StreamJob):
    """Upserts each tweet's latest fetch into ``latest_tweets`` and quarantines unloadable lines."""

    inputs = ("tweet_lines",)

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.tweets = self.out.keyed_table("latest_tweets", latest_fetches)
        self.quarantine = self.out.growing_table("quarantined_lines")

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines)

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.append(unloaded_lines(batch_df), version)
        self.tweets.upsert(loaded_tweets(batch_df), version)

    def result(self) -> DataFrame:
        user_id = author_id().alias("user_id")
        return self.tweets.read().select(
            "id_str", "line_id", "created_at", "lang", "full_text", user_id, "n_lines"
        )


class LateTweetStream(StreamJob):
    """Finalizes daily on-time counts after ``open_days`` and routes late data to ``late_lines``.

    Batches must arrive in ``line_id`` order. A day closes at the first line dated more than
    ``open_days`` after it, so the only state is each day's first line and no lines need sorting. A
    watermark only advances between batches, which would make lateness depend on batch boundaries.
    """

    inputs = ("tweet_lines",)

    def __init__(self, spark: SparkSession, out_dir: str, open_days: int = 14) -> None:
        super().__init__(spark, out_dir)
        self.open_days = open_days
        self.first_lines = self.out.keyed_table("first_lines", _get_first_line_per_day)
        self.late_lines = self.out.growing_table("late_lines")
        self.counts = self.out.count_table("daily_counts", "date")

    def transform(self, lines: DataFrame) -> DataFrame:
        parsed_df = parse_lines(lines.withColumn("raw", F.col("line")))
        date = parse_posting_date(F.col("tweet.created_at")).alias("date")
        return parsed_df.withColumn("line", F.col("raw")).select(*lines.columns, date)

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_df = batch_df.filter(F.col("date").isNotNull())
        self.first_lines.upsert(batch_df, version)
        # One row per calendar day, so both the unpartitioned window and the broadcast are small.
        cutoff_window = Window.orderBy(F.unix_date("date").desc()).rangeBetween(
            Window.unboundedPreceding, -self.open_days - 1
        )
        cutoffs_df = self.first_lines.read().select(
            "date", F.min("line_id").over(cutoff_window).alias("closed_by")
        )
        is_late = F.coalesce(F.col("line_id") > F.col("closed_by"), F.lit(False))
        count_cols = (~is_late).cast("long").alias("n_on_time"), is_late.cast(
            "long"
        ).alias("n_late")
        lines_df = batch_df.join(F.broadcast(cutoffs_df), "date")
        self.late_lines.append(lines_df.filter(is_late), version)
        self.counts.upsert(lines_df.select("date", *count_cols), version)

    def result(self) -> DataFrame:
        return self.counts.read()


def _get_first_line_per_day(lines: DataFrame) -> DataFrame:
    return lines.groupBy("date").agg(F.min("line_id").alias("line_id"))
