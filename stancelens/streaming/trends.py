"""Streaming sentiment and hashtag aggregations over tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.tweets import tweet_id
from stancelens.operators.enrichment import (
    filter_timestamped_tweets,
    with_date,
    with_sentiment,
)
from stancelens.operators.hashtags import (
    count_hashtags,
    explode_hashtags,
    filter_with_hashtags,
)
from stancelens.operators.spreading import join_lookup
from stancelens.operators.terms import TOP_TERMS, filter_by_class, rank_terms
from stancelens.operators.timeline import count_by_day
from stancelens.streaming.job import StreamJob, deduplicate_stream
from stancelens.workspace import cached


def _label_batch(batch_df: DataFrame, labeled: DataFrame) -> DataFrame:
    """Add ``sentiment``, prefiltering the label table because it is much larger than a batch.

    Tweet IDs increase over time, so filtering on the batch's ID range skips most label files.
    """
    ids_df = batch_df.select(tweet_id().alias("tweetid"))
    min_id, max_id = ids_df.agg(F.min("tweetid"), F.max("tweetid")).first()
    in_range_df = labeled.filter(F.col("tweetid").between(min_id, max_id))
    return with_sentiment(
        batch_df, join_lookup(in_range_df, ids_df.distinct(), "tweetid", "left_semi")
    )


class DailySentimentStream(StreamJob):
    """Labels tweets as they arrive, appends them to ``enriched`` and updates ``daily_counts``."""

    inputs = ("tweets",)

    def __init__(self, spark: SparkSession, out_dir: str, labeled: DataFrame) -> None:
        super().__init__(spark, out_dir)
        self.labeled = labeled
        self.enriched = self.out.growing_table("enriched")
        self.counts = self.out.count_table("daily_counts", "date", "sentiment")

    def transform(self, tweets: DataFrame) -> DataFrame:
        return with_date(tweets)

    def store(self, batch_df: DataFrame, version: int) -> None:
        with cached(_label_batch(batch_df, self.labeled)) as enriched_df:
            self.enriched.append(enriched_df, version)
            self.counts.upsert(count_by_day(enriched_df), version)

    def result(self) -> DataFrame:
        return self.counts.read()


class TopHashtagStream(StreamJob):
    """Writes the top ``k`` hashtags per sentiment class to ``board`` after every batch.

    ``hashtag_counts`` tracks all hashtags, so one that enters the top ``k`` later has its full
    count. Counts never decrease, so only the current top ``k`` and the batch's hashtags are ranked.
    """

    inputs = ("tweets",)

    def __init__(
        self, spark: SparkSession, out_dir: str, labeled: DataFrame, k: int = TOP_TERMS
    ) -> None:
        super().__init__(spark, out_dir)
        self.labeled = labeled
        self.k = k
        self.counts = self.out.count_table("hashtag_counts", "sentiment", "hashtag")
        self.board = self.out.table("board")

    def transform(self, tweets: DataFrame) -> DataFrame:
        return filter_with_hashtags(tweets).select("id_str", "entities")

    def store(self, batch_df: DataFrame, version: int) -> None:
        with cached(
            count_hashtags(filter_by_class(_label_batch(batch_df, self.labeled)))
        ) as batch_counts_df:
            self.counts.upsert(batch_counts_df, version)
            candidates_df = batch_counts_df.select("sentiment", "hashtag")
            if self.board.exists():
                candidates_df = candidates_df.union(
                    self.board.read().select(*candidates_df.columns)
                )
            totals_df = self.counts.look_up(candidates_df.distinct())
            self.board.replace(rank_terms(totals_df, "hashtag", self.k), version)

    def result(self) -> DataFrame:
        return self.board.read()


class HashtagWindowStream(StreamJob):
    """Maintains ``windows``: distinct uses per hashtag over sliding event-time windows."""

    inputs = ("tweets",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        min_uses: int = 3,
    ) -> None:
        super().__init__(spark, out_dir)
        self.window = F.window("posted_at", window_duration, slide_duration)
        self.min_uses = min_uses
        self.windows = self.out.keyed_table("windows", _get_latest_window_counts)

    def transform(self, tweets: DataFrame) -> DataFrame:
        hashtags_df = (
            explode_hashtags(filter_timestamped_tweets(tweets))
            .select("id_str", "posted_at", "hashtag")
            .dropna()
        )
        grouped = deduplicate_stream(hashtags_df).groupBy(self.window, "hashtag")
        counts_df = grouped.agg(F.count("*").alias("n_uses"))
        return counts_df.filter(F.col("n_uses") >= self.min_uses).select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "hashtag",
            "n_uses",
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.windows.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.windows.read()


def _get_latest_window_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per window and hashtag: the maximum, since counts never decrease."""
    grouped = counts.groupBy("window_start", "window_end", "hashtag")
    return grouped.agg(F.max("n_uses").alias("n_uses"))
