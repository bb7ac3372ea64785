"""Match retweets to their original tweets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancelens.functions.dates import parse_posting_timestamp
from stancelens.functions.text import fingerprint
from stancelens.functions.tweets import author_handle, retweet_body, retweet_source
from stancelens.operators.retweets import filter_retweets
from stancelens.operators.spreading import join_lookup
from stancelens.workspace import materialize

_ELLIPSIS = "…"
_NOT_TRUNCATED = -1
_SECONDS_PER_DAY = 86_400


def match_retweets_to_originals(enriched: DataFrame) -> DataFrame:
    """Left-join each retweet to its source's latest matching tweet as of the retweet time.

    A retweet contains either the full original text or a prefix followed by an ellipsis. To make
    prefix matching an equi-join, each original gets one candidate row per truncation length seen
    in retweets of its author.
    """
    epoch_seconds = F.unix_seconds(parse_posting_timestamp(F.col("created_at"))).alias(
        "second"
    )
    tweets = materialize(
        enriched.select(
            "id_str",
            "full_text",
            "sentiment",
            author_handle().alias("handle"),
            epoch_seconds,
        )
    )
    body = F.regexp_replace(retweet_body(), r"\A ", "")
    prefix_length = F.when(body.endswith(_ELLIPSIS), F.length(body) - 1).otherwise(
        _NOT_TRUNCATED
    )
    retweets = materialize(
        filter_retweets(tweets)
        .withColumns({"cut": prefix_length, "full_text": body})
        .select("id_str", "source", "sentiment", "second", "cut", _quote_join_key())
    )
    prefix_lengths = retweets.groupBy("source").agg(F.collect_set("cut").alias("cuts"))
    originals = tweets.filter(retweet_source().isNull()).dropna(
        subset=["id_str", "second"]
    )
    candidates = (
        join_lookup(
            originals.withColumnRenamed("handle", "source"),
            prefix_lengths,
            "source",
            "inner",
        )
        .withColumn("cut", F.explode("cuts"))
        .filter(F.col("cut") <= F.length("full_text"))
        .withColumn("offer", F.struct("second", "id_str", "full_text", "sentiment"))
        .select(_quote_join_key(), "second", "offer")
    )
    retweet_times = retweets.select("quote", "second").dropna()
    return join_lookup(
        retweets,
        _find_latest_candidates_as_of(retweet_times, candidates),
        ["quote", "second"],
    ).select(
        "id_str",
        "source",
        "sentiment",
        F.col("offer.id_str").alias("original_id"),
        F.col("offer.full_text").alias("original_text"),
        F.col("offer.sentiment").alias("original_sentiment"),
        (F.col("second") - F.col("offer.second")).alias("delay_seconds"),
    )


def _quote_join_key() -> Column:
    """Build a hashed join key from ``source`` and ``full_text`` truncated to ``cut`` characters."""
    text = F.col("full_text")
    prefix_length = F.col("cut")
    quoted_text = F.when(prefix_length == _NOT_TRUNCATED, text).otherwise(
        F.left(text, prefix_length)
    )
    return fingerprint("source", "cut", quoted_text.alias("text")).alias("quote")


def _find_latest_candidates_as_of(
    retweet_times: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the latest candidate (``offer``) per ``quote`` as of each ``second`` in either input.

    To avoid sorting all rows of a skewed key in one task, one window runs within each day and
    another runs across days.
    """
    day = F.floor(F.col("second") / _SECONDS_PER_DAY).alias("day")
    per_second = (
        candidates.unionByName(retweet_times, allowMissingColumns=True)
        .groupBy("quote", day, "second")
        .agg(F.max("offer").alias("offer"))
    )
    daily_window = Window.partitionBy("quote").orderBy("day")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_before_day = (
        per_second.groupBy("quote", "day")
        .agg(F.max("offer").alias("offer"))
        .select("quote", "day", F.max("offer").over(prior_days_window).alias("earlier"))
    )
    latest_within_day = F.max("offer").over(
        Window.partitionBy("quote", "day").orderBy("second")
    )
    return per_second.join(latest_before_day, ["quote", "day"]).select(
        "quote", "second", F.coalesce(latest_within_day, "earlier").alias("offer")
    )
