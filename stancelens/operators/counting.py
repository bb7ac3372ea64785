"""Counts and sums per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows as ``n``, grouped by ``keys``. With no keys, count the whole DataFrame."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)
