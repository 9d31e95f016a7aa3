"""Calibrate search scores into page relevance probabilities using logistic regression."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.scaling.sizes import collect_bounded_sample
from foliovec.scaling.sums import sum_over_batches
from foliovec.schemas import PAGE_KEY, VECTOR_SIZE
from foliovec.search.evaluation import deduplicate_labels
from foliovec.search.tokens import score_pairs, usable
from foliovec.storage.models import load_arrays, save_arrays
from foliovec.storage.workspace import materialize

RELEVANT_GRADE = 2
FEATURES = ("token_score", "pooled_score")

# L2 penalty of w^2 / 2 per feature weight; the intercept is not regularised.
_L2_PENALTY = np.diag([1.0, 1.0, 0.0])
_SAMPLE_SIZE = 4096
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Calibration:
    """Logistic regression model. `weights` holds the `FEATURES` weights, then the intercept."""

    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Calibration":
        """Load a model written by `save`."""
        return cls(**load_arrays(spark, folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        save_arrays(spark, folder, weights=self.weights)

    def probability(self) -> Column:
        """Return an expression for the relevance probability given the `FEATURES` columns."""
        *coefficients, intercept = self.weights.tolist()
        terms = (
            F.col(name) * coef
            for name, coef in zip(FEATURES, coefficients, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


def build_training_examples(
    labels: DataFrame, pages: DataFrame, queries: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Materialize the `relevant` label and `FEATURES` for each graded query-page pair."""
    grades = materialize(deduplicate_labels(labels), "grades")
    scored = score_pairs(grades, usable(pages, *PAGE_KEY, size=size), queries, size)
    examples = scored.select(
        "query_id",
        *PAGE_KEY,
        (F.col("grade") >= RELEVANT_GRADE).alias("relevant"),
        (F.col("late_score") / F.col("query_tokens")).alias("token_score"),
        "pooled_score",
    )
    return materialize(examples, "examples")


def calibrate(examples: DataFrame) -> Calibration:
    """Fit the model with Newton's method, warm-started on a sample to reduce full scans.

    If all examples have the same label, the intercept is infinite and the probability is 0 or 1.
    """
    num_relevant, num_examples = examples.agg(
        F.count_if("relevant"), F.count("*")
    ).first()
    if num_relevant in (0, num_examples):
        return Calibration(np.array([0, 0, np.inf if num_relevant else -np.inf]))

    weights = np.array([0, 0, np.log(num_relevant / (num_examples - num_relevant))])
    sample = collect_bounded_sample(
        examples, ["query_id", *PAGE_KEY], _SAMPLE_SIZE, num_examples
    )
    if len(sample["relevant"].unique()) == 2:
        weights = _minimise(lambda candidate: _log_loss(candidate, sample), weights)

    def compute_full_loss(candidate: np.ndarray) -> np.ndarray:
        return sum_over_batches(examples, partial(_log_loss, candidate), (13,))

    return Calibration(_minimise(compute_full_loss, weights))


def _minimise(
    loss_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised loss with Newton's method, halving steps that increase it."""
    step, best_objective = np.zeros(3), np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights - step
        loss, gradient, hessian = np.split(loss_fn(candidate), [1, 4])
        objective = loss[0] + candidate @ _L2_PENALTY @ candidate / 2
        if objective > best_objective * (1 + 1e-12):
            step /= 2
            continue
        weights, best_objective = candidate, objective
        step = np.linalg.solve(
            hessian.reshape(3, 3) + _L2_PENALTY, gradient + _L2_PENALTY @ candidate
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights - step
    raise ArithmeticError(f"The fit has not settled after {_MAX_ITERATIONS} steps")


def _log_loss(weights: np.ndarray, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the summed log loss, gradient (3 values) and Hessian (9 values) as a flat array."""
    x = np.column_stack(
        [*(rows[name].to_numpy() for name in FEATURES), np.ones(len(rows))]
    )
    y = rows["relevant"].to_numpy(zero_copy_only=False)
    logits = x @ weights
    probs = np.exp(-np.logaddexp(0, -logits))
    loss = np.sum(np.logaddexp(0, logits) - y * logits)
    return np.hstack([loss, (probs - y) @ x, (x.T * probs * (1 - probs) @ x).ravel()])
