"""Logistic regression of stance (belief vs. denial) on binary bag-of-words features.

MLlib's solver standardises every feature. With a penalty on the unscaled weights, rare words then
make the problem ill-conditioned, and a large corpus takes hundreds of passes. This solver
preconditions by each word's curvature and converges in about twenty passes at any corpus size.
"""

from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.classes import ANTI, PRO
from stancelens.models.vocabulary import (
    MAX_BROADCAST_WORDS,
    MIN_MESSAGES,
    fit_vectorizer,
    build_vocabulary,
)
from stancelens.operators.spreading import join_lookup
from stancelens.workspace import materialize

INTERCEPT_TOKEN = ""
L2_PENALTY = 0.0005
_WEIGHT_TOLERANCE = 0.002


class _FitState(NamedTuple):
    objective: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_word_weights(
    messages: DataFrame,
    penalty: float = L2_PENALTY,
    min_messages: int = MIN_MESSAGES,
    max_shared_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Fit the model and return ``word``, ``n_messages`` and ``weight`` (positive for belief).

    The weights minimise the mean log loss plus ``penalty`` times their squared L2 norm. Weights of
    the most frequent words form one vector sent to every task. Any remaining weights are kept in a
    DataFrame, and the two sets are optimised alternately. The intercept is stored under
    ``INTERCEPT_TOKEN``. The result is empty unless both classes have messages.
    """
    label = (F.col("sentiment") == PRO).cast("int").alias("label")
    examples = materialize(
        messages.filter(F.col("sentiment").isin(ANTI, PRO)).select(
            "message_id", label, F.array_distinct("tokens_clean").alias("tokens_clean")
        )
    )
    n_examples, n_pro = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    vocabulary = build_vocabulary(examples, min_messages)
    if n_pro in (0, n_examples):
        return vocabulary.withColumn("weight", F.lit(0.0)).filter(F.lit(False))

    vectorizer = fit_vectorizer(examples, min_messages, max_shared_words)
    common_words = [*vectorizer.vocabulary, INTERCEPT_TOKEN]
    indices = F.array_append(F.unwrap_udt("features")["indices"], len(common_words) - 1)
    examples = vectorizer.transform(examples).withColumns(
        {"slots": indices, "offset": F.lit(0.0)}
    )
    examples = materialize(examples.drop("features"))
    log_odds = np.log(n_pro / (n_examples - n_pro))
    common_weights = _fit_common_weights(
        examples, np.append(np.zeros(len(common_words) - 1), log_odds), penalty
    )

    def to_dataframe(weights: np.ndarray) -> DataFrame:
        return messages.sparkSession.createDataFrame(
            pa.table({"word": common_words, "weight": weights})
        )

    fitted = to_dataframe(common_weights)
    if len(common_words) > max_shared_words:
        rare_weights = vocabulary.join(fitted, "word", "left_anti").select(
            "word", F.lit(0.0).alias("weight")
        )
        common_weights, rare_weights = _fit_alternating(
            examples, common_weights, rare_weights, n_examples, penalty
        )
        fitted = to_dataframe(common_weights).unionByName(rare_weights)
    return vocabulary.join(fitted, "word", "right").fillna({"n_messages": n_examples})


def _with_errors(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add each message's ``loss`` and ``error``. ``offset`` is the sum of its rare-word weights."""
    weights_col = examples.sparkSession.createDataFrame(
        pa.table({"vector": [weights]})
    ).scalar()
    margin = F.aggregate(
        "slots", "offset", lambda acc, index: acc + F.col("vector")[index]
    )
    neg_signed_margin = F.col("margin") * (1 - 2 * F.col("label"))
    loss = F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin")))
    error = 1 / (1 + F.exp(-F.col("margin"))) - F.col("label")
    scored = examples.withColumn("vector", weights_col).withColumn("margin", margin)
    return scored.withColumns({"loss": loss, "error": error})


def _fit_common_weights(
    examples: DataFrame, initial_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the common-word weights and the intercept (the last element) with L-BFGS."""
    weights = initial_weights
    state = _evaluate_objective(examples, initial_weights, penalty)
    history = deque(maxlen=20)
    while np.linalg.norm(state.gradient) > 2 * penalty * _WEIGHT_TOLERANCE:
        step = _quasi_newton_step(state, history)
        trial = _evaluate_objective(examples, weights + step, penalty)
        while trial.objective >= state.objective and trial.gradient @ step > 0:
            step = step / 2
            trial = _evaluate_objective(examples, weights + step, penalty)
        history.append((step, trial.gradient - state.gradient))
        weights, state = weights + step, trial
    return weights


def _evaluate_objective(
    examples: DataFrame, weights: np.ndarray, penalty: float
) -> _FitState:
    """Compute the objective, gradient and diagonal curvature estimate in one pass."""
    sums = (
        _with_errors(examples, weights)
        .select(F.explode("slots").alias("slot"), "loss", "error")
        .groupBy("slot")
        .agg(F.sum("loss"), F.sum("error"), F.count("*"))
    )
    _, loss, error, n = (
        column.to_numpy() for column in sums.toArrow().sort_by("slot").columns
    )
    l2_curvature = np.append(np.full(len(weights) - 1, 2 * penalty), 0)
    # Every message has the intercept feature, so the last index holds the totals over all messages.
    return _FitState(
        objective=loss[-1] / n[-1] + l2_curvature @ weights**2 / 2,
        gradient=error / n[-1] + l2_curvature * weights,
        curvature=n / n[-1] / 4 + l2_curvature,
    )


def _quasi_newton_step(
    state: _FitState, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the next step with the L-BFGS two-loop recursion.

    ``history`` holds the previous weight updates ``s`` and their gradient differences ``y``.
    """
    step, alphas = -state.gradient, []
    for s, y in reversed(history):
        alphas.append(s @ step / (s @ y))
        step = step - alphas[-1] * y
    step = step / state.curvature
    for (s, y), alpha in zip(history, reversed(alphas)):
        step = step + (alpha - y @ step / (s @ y)) * s
    return step


def _fit_alternating(
    examples: DataFrame,
    common_weights: np.ndarray,
    rare_weights: DataFrame,
    n_examples: int,
    penalty: float,
) -> tuple[np.ndarray, DataFrame]:
    """Alternate rare-word gradient steps with refits of the common weights until convergence.

    The penalty dominates a rare word's curvature, so a single step nearly reaches its optimum.
    """
    while True:
        sums = (
            _with_errors(examples, common_weights)
            .withColumn("word", F.explode("tokens_clean"))
            .groupBy("word")
            .agg(
                F.sum("error").alias("error"),
                F.sum(F.size("tokens_clean")).alias("size"),
            )
        )
        gradient = F.col("error") / n_examples + 2 * penalty * F.col("weight")
        curvature = F.col("size") / (4 * n_examples) + 2 * penalty
        rare_weights = materialize(rare_weights.join(sums, "word"))
        gradient_norm = rare_weights.agg(F.sqrt(F.sum(gradient**2))).first()[0] or 0.0
        if gradient_norm <= 2 * penalty * _WEIGHT_TOLERANCE:
            return common_weights, rare_weights.select("word", "weight")

        rare_weights = rare_weights.select(
            "word", (F.col("weight") - gradient / curvature).alias("weight")
        )
        tokens = examples.select("message_id", F.explode("tokens_clean").alias("word"))
        offsets = (
            join_lookup(tokens, rare_weights, "word", "inner")
            .groupBy("message_id")
            .agg(F.sum("weight").alias("offset"))
        )
        examples = examples.drop("offset").join(offsets, "message_id", "left")
        examples = materialize(examples.fillna({"offset": 0.0}))
        common_weights = _fit_common_weights(examples, common_weights, penalty)
