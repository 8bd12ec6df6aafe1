"""A log-linear Tweedie regression pooled over all materials, for those with too little history for their own model.

MLlib's generalised linear regression takes full steps only, and diverges on a single mistyped quantity.
This implementation uses Newton's method with a line search. Each iteration is one distributed aggregation
over all training rows and evaluates several step sizes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, log1p

from stocktide.errors import InputError
from stocktide.functions.policy import not_negative
from stocktide.functions.text import normalize_class
from stocktide.operators.features import HISTORY_FEATURES
from stocktide.settings import ROLLING_MEAN_WINDOWS, ServicePolicy
from stocktide.sources.scratch import temporary_tables

LEVEL_FEATURE = f"mean_{max(ROLLING_MEAN_WINDOWS)}"
LEVEL_FLOOR = (
    0.05  # Added to the rolling mean to avoid log(0) after a month without demand.
)
RIDGE_PENALTY = 1.0  # Keeps the fit well-defined when a term is constant or a weekday never has demand.
MAX_ITERATIONS = 200
STEP_TOLERANCE = 1e-3
STEP_SIZES = (2, 1, 1 / 2, 1 / 8)


class _LineSearchResult(NamedTuple):
    """Candidate weights, their penalised loss and the Newton step from that point."""

    weights: np.ndarray
    loss: float
    step: np.ndarray


def fit_pooled_model(
    train_df: DataFrame, power: float = 1.1, policy: ServicePolicy = ServicePolicy()
) -> Column:
    """Fit the model to feature rows and return its prediction as a column expression over the same features.

    Iterates until convergence, and raises `InputError` if the fit does not converge.
    """
    terms = _regression_terms(policy)
    examples_df = train_df.select(
        not_negative(col("qty")).alias("target"),
        _level().alias("level"),
        *(term.alias(f"term_{i}") for i, term in enumerate(terms)),
    )
    with temporary_tables(train_df.sparkSession) as materializer:
        examples_df = materializer(examples_df, "examples")
        [ratio] = examples_df.agg(F.sum("target") / F.sum("level")).first()
        if not ratio:
            return lit(0.0)
        weights = _minimise_loss(
            examples_df, np.array([np.log(ratio)] + [0.0] * (len(terms) - 1)), power
        )
    return exp(
        sum(
            (term * weight for term, weight in zip(terms, weights.tolist())),
            log(_level()),
        )
    )


def _level() -> Column:
    return not_negative(col(LEVEL_FEATURE)) + LEVEL_FLOOR


def _regression_terms(policy: ServicePolicy) -> list[Column]:
    """Return the intercept and feature terms. Quantities are scaled by the level to be comparable across materials."""
    indicators = [
        *(col("day_of_week") == weekday for weekday in range(1, 6)),
        col("is_weekend") == 1,
        *(normalize_class(col("day_class")) == name for name in policy.factors),
    ]
    return [
        lit(1.0),
        log(_level()),
        log1p(_level()),
        col("month_sin"),
        *(
            log1p(not_negative(col(name)) / _level())
            for name in HISTORY_FEATURES
            if name != LEVEL_FEATURE
        ),
        *(indicator.cast("double") for indicator in indicators),
    ]


def _minimise_loss(
    examples_df: DataFrame, initial_weights: np.ndarray, power: float
) -> np.ndarray:
    best = _line_search(examples_df, [initial_weights], power)
    for _ in range(MAX_ITERATIONS if np.isfinite(best.loss) else 0):
        if np.abs(best.step).max() < STEP_TOLERANCE:
            return best.weights
        trial = _line_search(
            examples_df,
            [best.weights + step_size * best.step for step_size in STEP_SIZES],
            power,
        )
        best = (
            trial
            if trial.loss < best.loss
            else best._replace(step=best.step * min(STEP_SIZES) ** 2)
        )
    raise InputError(
        "The pooled model does not converge; look for mistyped quantities."
    )


def _line_search(
    examples_df: DataFrame, candidates: list[np.ndarray], power: float
) -> _LineSearchResult:
    """Return the candidate with the lowest loss. Each task emits a partial loss, gradient and Hessian per candidate."""
    n_terms = len(candidates[0])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(candidates), 1 + n_terms + n_terms * n_terms))
        for batch in batches:
            target, level, *terms = (values.to_numpy() for values in batch.columns)
            x = np.array(terms)
            with np.errstate(over="ignore", invalid="ignore"):
                for acc, linear_predictor in zip(sums, np.log(level) + candidates @ x):
                    observed, expected = target * np.exp(
                        (1 - power) * linear_predictor
                    ), np.exp((2 - power) * linear_predictor)
                    loss = observed.sum() / (power - 1) + expected.sum() / (2 - power)
                    hessian = (
                        x * ((power - 1) * observed + (2 - power) * expected)
                    ) @ x.T
                    acc += np.concatenate(
                        [[loss], x @ (expected - observed), hessian.ravel()]
                    )
        yield pa.record_batch({"position": np.arange(sums.size), "value": sums.ravel()})

    def evaluate_candidate(weights: np.ndarray, sums: np.ndarray) -> _LineSearchResult:
        if not np.isfinite(sums).all():
            return _LineSearchResult(weights, np.inf, np.zeros(n_terms))
        ([loss], gradient, hessian), ridge = np.split(
            sums, [1, 1 + n_terms]
        ), RIDGE_PENALTY * (np.arange(n_terms) > 0)
        step, *_ = np.linalg.lstsq(
            hessian.reshape(n_terms, n_terms) + np.diag(ridge),
            -gradient - ridge * weights,
        )
        return _LineSearchResult(weights, loss + ridge @ weights**2 / 2, step)

    partial_sums_df = examples_df.mapInArrow(
        aggregate_partition, "position bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("position")["value"]
    )
    return min(
        map(
            evaluate_candidate, candidates, np.split(totals.to_numpy(), len(candidates))
        ),
        key=lambda result: result.loss,
    )
