"""Approximate reports computed from fixed-size sketches, with a small, stated error."""

from pyspark.sql import DataFrame, SparkSession

from stancelens.operators import sketches
from stancelens.plans.inputs import read_clean_words, read_enriched
from stancelens.sources.outputs import Outputs
from stancelens.sources.tables import read_table


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct authors per month and class, with totals across months and classes.

    Writes one sketch per month and class to ``author_sketches``. Totals, marked by a null grouping
    key, merge those sketches instead of rescanning the tweets.
    """
    author_sketches = sketches.build_author_sketches(read_enriched(spark, data_dir))
    return sketches.estimate_authors(
        Outputs(spark, out_dir).save("author_sketches", author_sketches)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the union and intersection of authors for each pair of classes."""
    return sketches.estimate_audience_overlap(read_enriched(spark, data_dir))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find words that make up at least ``share`` of a class's tokens, using a fixed-size sketch.

    This avoids shuffling the vocabulary. Frequencies are estimates, while ``n_tokens`` is exact.
    """
    return sketches.estimate_frequent_words(read_clean_words(spark, data_dir), share)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 75th, 90th and 99th percentiles of message length per class."""
    return sketches.estimate_length_quantiles(read_table(spark, data_dir, "labeled"))
