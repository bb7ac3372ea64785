"""Streaming jobs for labels and label corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.text import fingerprint
from stancelens.functions.tweets import tweet_id
from stancelens.operators.cleaning import build_corpus, filter_original_labels
from stancelens.operators.enrichment import with_date
from stancelens.operators.updates import latest_change
from stancelens.operators.words import count_words_and_messages
from stancelens.schemas import CORPUS_SCHEMA, LABELED_SCHEMA
from stancelens.streaming.job import StreamJob, deduplicate_stream
from stancelens.workspace import cached


class WordCountStream(StreamJob):
    """Cleans each new message once, appends it to ``corpus`` and updates ``word_counts``."""

    inputs = ("labeled",)

    def __init__(
        self, spark: SparkSession, out_dir: str, stop_words: DataFrame
    ) -> None:
        super().__init__(spark, out_dir)
        self.stop_words = stop_words
        self.corpus = self.out.corpus_table("corpus")
        self.counts = self.out.count_table("word_counts", "sentiment", "word")

    def transform(self, labeled: DataFrame) -> DataFrame:
        # Deduplicate on a 16-byte hash to keep the message text out of the state store.
        keyed_df = filter_original_labels(labeled).withColumn(
            "key", fingerprint(*LABELED_SCHEMA.names)
        )
        return deduplicate_stream(keyed_df, ["key"]).drop("key")

    def store(self, batch_df: DataFrame, version: int) -> None:
        with cached(
            build_corpus(batch_df, self.stop_words).select(*CORPUS_SCHEMA.names)
        ) as corpus_df:
            self.corpus.append(corpus_df, version)
            self.counts.upsert(count_words_and_messages(corpus_df), version)

    def result(self) -> DataFrame:
        return self.counts.read()


class LabelMatchStream(StreamJob):
    """Joins tweet dates to labels, regardless of arrival order, and appends them to ``matches``.

    Both sides are deduplicated before the stream-stream join, so its state holds only distinct
    dates and sentiment codes per tweet ID, and each match is emitted exactly once.
    """

    inputs = ("tweets", "labeled")

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.matches = self.out.growing_table("matches")

    def transform(self, tweets: DataFrame, labeled: DataFrame) -> DataFrame:
        dates_df = with_date(tweets).select(tweet_id().alias("tweetid"), "date")
        dates_df = dates_df.dropna(subset="tweetid")
        labels_df = labeled.select("tweetid", "sentiment").dropna()
        return deduplicate_stream(labels_df).join(
            deduplicate_stream(dates_df), "tweetid"
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.matches.append(batch_df, version)

    def result(self) -> DataFrame:
        return self.matches.read()


class CurrentLabelStream(StreamJob):
    """Maintains each tweet's latest correction and distinct correction count in ``labels``."""

    inputs = ("label_changes",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.labels = self.out.keyed_table("labels", _get_latest_states)

    def transform(self, changes: DataFrame) -> DataFrame:
        return _get_current_labels(
            deduplicate_stream(changes, ["change_id"]), F.count("*")
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.labels.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.labels.read()


def _get_current_labels(changes: DataFrame, n_changes: Column) -> DataFrame:
    states_df = changes.groupBy("tweetid").agg(
        latest_change().alias("latest"), n_changes.alias("n_changes")
    )
    return states_df.select(
        "tweetid",
        "latest.sentiment",
        "latest.changed_at",
        "latest.change_id",
        "n_changes",
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    return _get_current_labels(states, F.max("n_changes"))
