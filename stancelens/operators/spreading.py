"""Helpers that distribute work evenly across tasks when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_TASK = 100_000
_RANKING_SALTS = 256


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with one row per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions across
    tasks. Skew join optimization only applies when both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning, which rules out a lookup just aggregated
    by the same key. Recomputing the keys before and after the join meets both conditions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    recomputed = {key: F.greatest(key, key) for key in join_keys}
    return df.join(lookup.withColumns(recomputed), join_keys, how).withColumns(
        recomputed
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join with ``df`` should be a sort-merge join, regardless of input size.

    Broadcasts pass through the driver. Spark limits the size of each one, but not the total
    accumulated by a loop that broadcasts its entire state on every iteration.
    """
    return df.hint("merge")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. ``order_by`` must break ties.

    No task sorts an entire group. For a small ``k``, Spark keeps only each task's top rows before
    the shuffle. Above its window group limit threshold, salted subgroups are limited first.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_RANKING_SALTS))
        df = _rank_and_limit(df, [*group_by, salt], order_by, k)
    return _rank_and_limit(df, group_by, order_by, k)


def _rank_and_limit(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def repeat_rows(
    df: DataFrame, count_col: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Replicate each row by its value in ``count_col``, splitting large counts across tasks."""
    n_copies = F.col(count_col)
    offsets = F.sequence(F.lit(0).cast("long"), n_copies - 1, F.lit(copies_per_task))
    chunks = (
        df.filter(n_copies > copies_per_task)
        .withColumn("_start", F.explode(offsets))
        .repartition("_start")
        .withColumn(
            count_col, F.least(n_copies - F.col("_start"), F.lit(copies_per_task))
        )
        .drop("_start")
    )
    return (
        df.filter(n_copies.between(1, copies_per_task))
        .unionByName(chunks)
        .withColumn(count_col, F.explode(F.sequence(F.lit(1), n_copies)))
        .drop(count_col)
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Spark inlines a regular column's expression into every downstream filter that references it.
    It cannot do so with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
