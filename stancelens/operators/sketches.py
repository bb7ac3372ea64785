"""Approximate aggregations using fixed-size sketches. Only sketches are shuffled, not input rows."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.classes import CLASSES
from stancelens.functions.tweets import author_id
from stancelens.operators.terms import filter_by_class

# 2**15 slots give a standard error below 0.6% for both HyperLogLog and theta sketches.
_LOG2_SLOTS = 15

LENGTH_PERCENTILES = (25, 50, 75, 90, 99)


def build_author_sketches(enriched: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the authors for each ``month`` and class."""
    month = F.trunc("date", "month").alias("month")
    posts = (
        filter_by_class(enriched)
        .select(month, "sentiment", author_id().alias("user_id"))
        .dropna()
    )
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _LOG2_SLOTS)
    return posts.groupBy("month", "sentiment").agg(sketch.alias("sketch"))


def estimate_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per month and class. Null keys mark subtotals and the grand total."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("month", "sentiment").agg(estimate.alias("n_authors"))


def estimate_audience_overlap(enriched: DataFrame) -> DataFrame:
    """Estimate author union and intersection sizes for each pair of classes using theta sketches."""
    posts = enriched.filter(author_id().isNotNull()).withColumn(
        "author", F.xxhash64(author_id())
    )
    sketches = filter_by_class(posts).agg(
        *(
            F.theta_sketch_agg(
                F.when(F.col("sentiment") == code, F.col("author")), _LOG2_SLOTS
            ).alias(name)
            for code, name in CLASSES.items()
        )
    )
    pairs = [
        F.struct(
            F.lit(code_a).alias("sentiment_a"),
            F.lit(code_b).alias("sentiment_b"),
            F.theta_sketch_estimate(F.theta_union(name_a, name_b, _LOG2_SLOTS)).alias(
                "n_either"
            ),
            F.theta_sketch_estimate(F.theta_intersection(name_a, name_b)).alias(
                "n_both"
            ),
        )
        for (code_a, name_a), (code_b, name_b) in combinations(CLASSES.items(), 2)
    ]
    estimates = sketches.select(F.inline(F.array(*pairs)))
    return estimates.withColumn("n_both", F.least("n_both", "n_either"))


def estimate_frequent_words(words: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the frequent words in each class using an approximate top-k sketch.

    Returns every word that makes up at least ``min_support`` of its class's tokens, and none below
    half of that. The sketch tracks enough words to keep the error under a fifth of ``min_support``,
    so a threshold of three quarters of ``min_support`` satisfies both guarantees.
    """
    threshold = 0.75 * min_support
    n_reported = math.ceil(2 / min_support)
    n_tracked = math.ceil(20 / min_support)
    top_words = F.call_function(
        "approx_top_k", F.col("word"), F.lit(n_reported), F.lit(n_tracked)
    )
    return (
        filter_by_class(words)
        .groupBy("sentiment")
        .agg(top_words.alias("leaders"), F.count("*").alias("n_tokens"))
        .select("sentiment", F.inline("leaders").alias("word", "frequency"), "n_tokens")
        .filter(F.col("frequency") >= threshold * F.col("n_tokens"))
    )


def estimate_length_quantiles(
    labeled: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTILES
) -> DataFrame:
    """Estimate message length percentiles per class, in code points, within 0.01% rank error."""
    lengths = F.percentile_approx(
        F.length("message"), [p / 100 for p in percentiles], 10_000
    )
    return (
        filter_by_class(labeled)
        .filter(F.col("message").isNotNull())
        .groupBy("sentiment")
        .agg(
            F.count("*").alias("n"),
            F.arrays_zip(F.lit(list(percentiles)), lengths).alias("marks"),
        )
        .select("sentiment", "n", F.inline("marks").alias("percent", "length"))
        .select("sentiment", "percent", "n", "length")
    )
