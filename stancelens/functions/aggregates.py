"""Aggregate functions that are not built into Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_in_order(order_by: str, value: Column) -> Column:
    """Collect non-null values sorted by ``order_by``. Only for bounded groups, such as a top-k."""
    entry = F.when(value.isNotNull(), F.struct(order_by, value.alias("value")))
    return F.array_sort(F.collect_list(entry))["value"]


def most_frequent(value_col: str, count: Column) -> Column:
    """Return the non-null value with the highest ``count``, breaking ties by lowest value."""
    return F.min(F.when(F.col(value_col).isNotNull(), F.struct(-count, value_col)))[
        value_col
    ]


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
