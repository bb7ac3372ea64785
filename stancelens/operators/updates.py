"""Apply id lists, tweet upserts and label corrections to existing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.functions.aggregates import total
from stancelens.functions.tweets import tweet_id
from stancelens.operators.enrichment import join_by_id
from stancelens.operators.screening import split_by_bloom_filter
from stancelens.operators.sequences import slice_in_order, with_neighbours
from stancelens.operators.spreading import join_lookup


def select_listed(tweets: DataFrame, id_list: DataFrame) -> DataFrame:
    """Return the tweets whose id is in ``id_list``, which can be arbitrarily large."""
    return join_by_id(tweets, id_list.select("tweetid").distinct(), "left_semi")


def mark_listed(enriched: DataFrame, id_list: DataFrame, sentiment: int) -> DataFrame:
    """Return the tweets in ``id_list`` with ``sentiment`` overridden and ``listed`` set to true."""
    overrides = {"sentiment": F.lit(sentiment), "listed": F.lit(True)}
    return select_listed(enriched, id_list).withColumns(overrides)


def preserve_sentiment_overrides(enriched: DataFrame, previous: DataFrame) -> DataFrame:
    """Reapply the sentiment overrides that ``mark_listed`` set in the ``previous`` table."""
    if "listed" not in previous.columns:
        return enriched
    listed = previous.filter("listed").groupBy("id_str", "listed")
    overrides = listed.agg(F.max("sentiment").alias("mark"))
    joined = join_lookup(enriched, overrides, "id_str")
    return joined.withColumn("sentiment", F.coalesce("mark", "sentiment")).drop("mark")


def _recency_sort_key() -> Column:
    return F.struct("fetched_at", "line_id", "full_text")


def latest_fetches(fetched: DataFrame) -> DataFrame:
    """Deduplicate ``loaded_tweets`` rows by ``id_str``, keeping the latest fetch.

    ``n_lines`` counts the input rows per id. Ties are broken by the highest ``line_id``. Previous
    results can be passed in again together with new ones.
    """
    value_cols = fetched.drop("id_str", "n_lines").columns
    n_lines = F.sum("n_lines") if "n_lines" in fetched.columns else F.count("*")
    return (
        fetched.groupBy("id_str")
        .agg(
            F.max_by(F.struct(*value_cols), _recency_sort_key()).alias("latest"),
            n_lines.alias("n_lines"),
        )
        .select("id_str", "latest.*", "n_lines")
    )


def with_action(df: DataFrame) -> DataFrame:
    """Default ``action`` to ``kept`` for rows that no merge has ``updated`` or ``inserted``."""
    action = F.col("action") if "action" in df.columns else F.lit(None)
    return df.withColumn("action", F.coalesce(action, F.lit("kept")))


def _action_after_update() -> Column:
    """Return the ``action`` for a stored row updated by a merge. Inserted rows stay ``inserted``."""
    return F.when(F.col("action") == "inserted", "inserted").otherwise("updated")


def resolve_tweet_upserts(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the single row to upsert for each fetched id, with its ``action``.

    The latest fetch is selected, which can be a stored row if it has a ``fetched_at`` timestamp.
    """
    candidates, _ = split_by_bloom_filter(stored, fetched, "id_str")
    matched = join_lookup(
        candidates, fetched.select("id_str").distinct(), "id_str", "left_semi"
    )
    matched = with_action(matched).withColumn("action", _action_after_update())
    versions = fetched.withColumn("action", F.lit("inserted")).unionByName(
        matched, True
    )
    latest = F.max_by(
        F.struct(*versions.drop("id_str", "action").columns), _recency_sort_key()
    )
    merged = versions.groupBy("id_str").agg(
        latest.alias("latest"), F.max("action").alias("action")
    )
    return merged.select("id_str", "latest.*", "action")


def latest_change() -> Column:
    """Return an aggregate selecting the latest correction, breaking ties by highest ``change_id``."""
    return F.max(F.struct("changed_at", "change_id", "sentiment"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the ``latest_change`` for each ``tweetid``."""
    per_tweet = changes.groupBy("tweetid").agg(latest_change().alias("latest"))
    return per_tweet.select("tweetid", "latest.*")


def build_corrected_labels(labeled: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the replacement rows for each corrected tweet, preserving all columns.

    ``sentiment`` comes from the latest correction and is null if that correction deletes the label.
    ``action`` is ``updated`` or ``inserted``, and ``is_news`` indicates whether the row changed.
    """
    latest = latest_changes(changes).select(
        "tweetid", F.col("sentiment").alias("corrected")
    )
    corrected = F.col("corrected")
    is_applied = (F.col("action") != "kept") & (
        corrected == F.col("sentiment")
    ).eqNullSafe(True)
    candidates, _ = split_by_bloom_filter(labeled, changes, "tweetid")
    updates = join_lookup(
        with_action(candidates), latest, "tweetid", "inner"
    ).withColumns({"is_news": ~is_applied, "action": _action_after_update()})
    inserts = (
        latest.filter(corrected.isNotNull())
        .join(updates.select("tweetid").distinct(), "tweetid", "left_anti")
        .withColumns({"is_news": F.lit(True), "action": F.lit("inserted")})
    )
    upserts = updates.unionByName(inserts, allowMissingColumns=True)
    return upserts.withColumn("sentiment", corrected).drop("corrected")


def merge_labels(labeled: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each tweet's latest correction and return all labels with their ``action``."""
    unchanged = join_lookup(
        labeled, changes.select("tweetid").distinct(), "tweetid", "left_anti"
    )
    corrected = build_corrected_labels(labeled, changes).filter(
        F.col("sentiment").isNotNull()
    )
    return with_action(unchanged).unionByName(corrected.drop("is_news"))


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Build each tweet's SCD Type 2 sentiment history. The current version has a null ``valid_to``.

    No-op corrections do not create a version, and a deleted label becomes a version with a null
    sentiment.
    """
    keys, order_by = ["tweetid"], ["changed_at"]
    effective = changes.groupBy(*keys, *order_by).agg(
        F.max_by("sentiment", "change_id").alias("sentiment")
    )
    sliced = slice_in_order(effective, keys, order_by)
    previous = F.col("previous")
    period_starts = (
        with_neighbours(sliced, keys, order_by, ["sentiment"])
        .filter(
            previous.isNull() | ~previous["sentiment"].eqNullSafe(F.col("sentiment"))
        )
        .select(*sliced.columns)
    )
    return with_neighbours(period_starts, keys, order_by, ["changed_at"]).select(
        "tweetid",
        F.col("position").cast("int").alias("version"),
        "sentiment",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
    )


def count_rows_by_tweet_and_day(enriched: DataFrame) -> DataFrame:
    """Count rows per ``tweetid``, ``date`` and ``sentiment`` as ``n``, for incremental recounts."""
    return (
        enriched.filter(F.col("date").isNotNull())
        .groupBy(tweet_id().alias("tweetid"), "date", "sentiment")
        .agg(F.count("*").alias("n"))
    )


def sum_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum ``n`` per ``date`` and ``sentiment``, dropping zero totals."""
    return (
        counts.groupBy("date", "sentiment")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
    )


def correct_daily_counts(
    counts: DataFrame, tweet_day_counts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply label corrections to ``counts`` as deltas, using ``count_rows_by_tweet_and_day`` output."""
    latest = latest_changes(changes).select(
        "tweetid", F.col("sentiment").alias("corrected")
    )
    delta_pair = F.array(
        F.struct("sentiment", (-F.col("n")).alias("n")),
        F.struct(F.col("corrected").alias("sentiment"), "n"),
    )
    deltas = join_lookup(tweet_day_counts, latest, "tweetid", "inner").select(
        "date", F.inline(delta_pair)
    )
    return sum_daily_counts(counts.unionByName(deltas))


def compare_daily_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Combine two sets of daily counts as ``n_before`` and ``n_after``, using 0 where missing."""
    combined = before.withColumnRenamed("n", "n_before").unionByName(
        after.withColumnRenamed("n", "n_after"), allowMissingColumns=True
    )
    sums = (total(name).alias(name) for name in ("n_before", "n_after"))
    return combined.groupBy("date", "sentiment").agg(*sums)
