"""Multinomial naive Bayes stored as a DataFrame of word weights.

Training is one aggregation and scoring is one join, so unlike with MLlib's classifier the
vocabulary never has to fit on one machine. A model has one row per ``word``, with its count ``n``
and a log-likelihood column per class. The log priors are stored under ``PRIOR_TOKEN``, an empty
string appended once to every message.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancelens.classes import CLASS_NAMES, CLASSES
from stancelens.functions.opinions import class_total, count_per_class
from stancelens.models.vocabulary import look_up_words
from stancelens.workspace import materialize

PRIOR_TOKEN = ""

# Scores within this tolerance are ties: they differ only by floating-point summation order.
_TIE_TOLERANCE = 1e-9


def train(messages: DataFrame, smoothing: float = 1.0, min_count: int = 1) -> DataFrame:
    """Train a model on labelled messages, keeping words that occur at least ``min_count`` times."""
    return _compute_log_weights(
        _count_words_per_class(messages, []), [], smoothing, min_count
    )


def classify(
    messages: DataFrame, model: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Add each message's ``predicted`` class and its ``probability``, and drop the tokens.

    Unknown words are ignored and ties go to the lowest class code. ``on`` lists extra join keys
    that select a model when the table holds several. An empty model yields no predictions.
    """
    columns = messages.drop("tokens_clean").columns
    words = messages.select(*columns, _explode_words())
    scores = (
        look_up_words(words, model, "n", [*on, "word"])
        .groupBy(*columns)
        .agg(*(F.sum(name).alias(name) for name in CLASS_NAMES))
        .withColumn("best", F.greatest(*CLASS_NAMES))
    )
    # Subtract the maximum score before exponentiating to avoid underflow on long messages.
    shifted_scores = {
        code: F.col(name) - F.col("best") for code, name in CLASSES.items()
    }
    return scores.select(
        *columns,
        F.coalesce(
            *(
                F.when(score > -_TIE_TOLERANCE, code)
                for code, score in shifted_scores.items()
            )
        ).alias("predicted"),
        (1 / sum(map(F.exp, shifted_scores.values()))).alias("probability"),
    )


def cross_validate(
    messages: DataFrame, n_folds: int, smoothing: float = 0.5, min_count: int = 3
) -> DataFrame:
    """Classify each ``fold`` of the messages with a model trained only on the other folds.

    Training counts are the totals minus the held-out fold's, so all models are trained in one pass.
    """
    with_folds = materialize(
        messages.withColumn("fold", F.pmod("tweetid", F.lit(n_folds)).cast("int"))
    )
    per_fold = F.map_from_entries(
        F.collect_list(F.struct("fold", F.struct(*CLASS_NAMES)))
    )
    held_out = F.try_element_at("per_fold", F.col("fold"))
    # Add-one smoothing of the class counts keeps the priors defined if the other folds are empty.
    pseudocount = (F.col("word") == PRIOR_TOKEN).cast("long")
    train_counts = {
        name: F.col(name) - F.coalesce(held_out[name], F.lit(0)) + pseudocount
        for name in CLASS_NAMES
    }
    counts = (
        _count_words_per_class(with_folds, ["fold"])
        .groupBy("word")
        .agg(
            per_fold.alias("per_fold"),
            *(F.sum(name).alias(name) for name in CLASS_NAMES),
        )
        .withColumn("fold", F.explode(F.lit(list(range(n_folds)))))
        .withColumns(train_counts)
        .drop("per_fold")
    )
    models = materialize(_compute_log_weights(counts, ["fold"], smoothing, min_count))
    return classify(with_folds, models, on=["fold"])


def _explode_words() -> Column:
    return F.explode(F.array_append("tokens_clean", PRIOR_TOKEN)).alias("word")


def _count_words_per_class(messages: DataFrame, group_cols: list[str]) -> DataFrame:
    words = messages.select(*group_cols, "sentiment", _explode_words())
    return words.groupBy(*group_cols, "word").agg(*count_per_class(F.col("sentiment")))


def _compute_log_weights(
    counts: DataFrame, group_cols: list[str], smoothing: float, min_count: int
) -> DataFrame:
    """Convert each group's counts to word log-likelihoods and class log priors."""
    is_prior = F.col("word") == PRIOR_TOKEN
    counts = materialize(counts.filter(is_prior | (class_total() >= min_count)))
    smoothed = F.struct(
        *(F.sum(F.col(name) + smoothing).alias(name) for name in CLASS_NAMES)
    )
    totals = counts.filter(~is_prior).groupBy(*group_cols).agg(smoothed.alias("total"))
    if group_cols:
        counts = counts.join(F.broadcast(totals), group_cols, "left")
    else:
        counts = counts.withColumn("total", totals.scalar())

    def log_weight(name: str) -> Column:
        prior = F.col(name) / class_total()
        likelihood = (F.col(name) + smoothing) / F.col("total")[name]
        # A class with no messages has a null log prior; use -inf so it is never predicted.
        log_prob = F.log(F.when(is_prior, prior).otherwise(likelihood))
        return F.coalesce(log_prob, F.lit(float("-inf"))).alias(name)

    return counts.select(
        *group_cols, "word", class_total().alias("n"), *map(log_weight, CLASS_NAMES)
    )
