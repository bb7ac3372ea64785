"""Classification metrics comparing ``predicted`` classes with the true ``sentiment``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.classes import CLASS_CODES


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def accuracy_per_fold(outcomes: DataFrame) -> DataFrame:
    """Return ``n`` and ``accuracy`` per fold, given counts by fold, sentiment and prediction."""
    accuracy = _count_where(F.col("predicted") == F.col("sentiment")) / F.sum("n")
    return outcomes.groupBy("fold").agg(
        F.sum("n").alias("n"), accuracy.alias("accuracy")
    )


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Return the message count ``n`` for each true and predicted class across all folds."""
    return outcomes.groupBy("sentiment", "predicted").agg(F.sum("n").alias("n"))


def class_scores(outcomes: DataFrame) -> DataFrame:
    """Return ``precision`` and ``recall`` per class.

    Precision is null if the class was never predicted; recall is null if it has no true examples.
    """
    actual = F.col("sentiment") == F.col("code")
    predicted = F.col("predicted") == F.col("code")
    return (
        outcomes.withColumn("code", F.explode(F.lit(list(CLASS_CODES))))
        .groupBy("code")
        .agg(
            F.try_divide(
                _count_where(actual & predicted), _count_where(predicted)
            ).alias("precision"),
            F.try_divide(_count_where(actual & predicted), _count_where(actual)).alias(
                "recall"
            ),
        )
        .withColumnRenamed("code", "sentiment")
    )
