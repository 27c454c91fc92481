"""Linear models without a closed form: robust (Huber) and logistic regression by Newton's method.

Each iteration runs one aggregation over the rows, which returns the loss, its gradient and its Hessian.
Convergence is quadratic, so it takes only a few passes where gradient descent would take dozens.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import add_up
from metricloom.operators.moments import Moments, compute_moments
from metricloom.operators.ranking import exact_quantile, compute_value_ranks
from metricloom.operators.regression import INTERCEPT, LinearModel
from metricloom.runtime import create_literal_df, materialize

# After this many consecutive passes with no improvement in the loss, weight updates are only rounding noise.
_IDLE_PASSES = 60
_LOSS_TOLERANCE = 1e-12
# The Huber loss has zero curvature beyond its threshold. This fraction of the usual IRLS weight is
# used there instead, so that the Hessian stays invertible.
_HUBER_TAIL_CURVATURE = 1e-4
_HUBER_TOLERANCE = 1e-11
# A threshold below this fraction of the target's standard deviation is rounding noise and treated as zero.
_ZERO_THRESHOLD = 1e-9
_LOGISTIC_TOLERANCE = 1e-9
# When the outcomes are separable, the curvature along the separating direction tends to zero.
_MIN_CURVATURE = 1e-11


class Loss(NamedTuple):
    """A row's loss with its first and second derivative with respect to the linear prediction."""

    value: Column
    slope: Column
    curvature: Column


class _NewtonIterate(NamedTuple):
    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def step(self) -> np.ndarray:
        return -np.linalg.lstsq(self.hessian, self.gradient)[0]


@dataclass(frozen=True)
class _Objective:
    """The total loss as a function of the intercept and feature weights. Features are centred for conditioning."""

    rows: DataFrame
    features: Sequence[str]
    means: np.ndarray
    loss: Callable[[Column], Loss]
    penalty: float = 0.0

    def at(self, weights: np.ndarray) -> _NewtonIterate:
        regressors = {
            f"_x{i}": F.col(name) - mean
            for i, (name, mean) in enumerate(zip(self.features, self.means.tolist()))
        }
        regressors = {"_one": F.lit(1.0)} | regressors
        prediction = add_up(
            weight * F.col(name) for weight, name in zip(weights.tolist(), regressors)
        )
        rows = self.rows.withColumns(regressors).withColumn("_prediction", prediction)
        rows = rows.withColumns(
            dict(
                zip(("_loss", "_slope", "_curvature"), self.loss(F.col("_prediction")))
            )
        )
        loss, *sums = rows.selectExpr(
            "sum(_loss)",
            *(f"sum(_slope * {x})" for x in regressors),
            *(
                f"sum(_curvature * {x} * {y})"
                for x, y in combinations_with_replacement(regressors, 2)
            ),
        ).first()
        hessian = np.zeros((len(regressors), len(regressors)))
        hessian[np.triu_indices(len(regressors))] = sums[len(regressors) :]
        hessian += np.triu(hessian, 1).T + self.penalty * np.eye(len(regressors))
        l2_gradient = self.penalty * weights
        return _NewtonIterate(
            weights,
            loss + l2_gradient @ weights / 2,
            np.array(sums[: len(regressors)]) + l2_gradient,
            hessian,
        )

    def descend(
        self, start: np.ndarray, should_stop: Callable[[_NewtonIterate], bool]
    ) -> _NewtonIterate | None:
        """Take Newton steps until ``should_stop``, halving any that raise the loss. Return None if progress stalls."""
        point = self.at(start)
        step_size = 1.0
        stalled_passes = 0
        best_loss = point.loss
        while not should_stop(point):
            if stalled_passes == _IDLE_PASSES:
                return None
            trial = self.at(point.weights + step_size * point.step)
            best_loss, stalled_passes = (
                (trial.loss, 0)
                if trial.loss < best_loss * (1 - _LOSS_TOLERANCE)
                else (best_loss, stalled_passes + 1)
            )
            point, step_size = (
                (trial, 1.0)
                if trial.loss <= point.loss * (1 + _LOSS_TOLERANCE)
                else (point, step_size / 2)
            )
        return point

    def uncentring(self) -> np.ndarray:
        """Return the matrix that maps weights to coefficients of the original, uncentred features."""
        matrix = np.eye(len(self.features) + 1)
        matrix[0, 1:] = -self.means
        return matrix


def fit_huber(
    rows: DataFrame, target: str, features: Sequence[str], width: float = 2.0
) -> DataFrame:
    """Fit a linear model that is robust to outliers in ``target`` (Huber 1964) and return one row per ``term``.

    The loss is quadratic up to ``threshold``, which is ``width`` times the exact median absolute
    least-squares residual, and linear beyond it. The result is empty if the least-squares fit is not
    unique or the threshold is 0. ``rows`` is scanned once per iteration and must not contain nulls.
    """
    schema = "term string, coefficient double, n bigint, threshold double"
    ols = compute_moments(rows, [*features, target]).fit(target, features)
    if not (ols.unique and ols.leaves_error):
        return create_literal_df(rows.sparkSession, [], schema)
    residuals = rows.select(
        F.abs(F.col(target) - LinearModel.of(ols).prediction()).alias("residual")
    )
    threshold = (
        width
        * compute_value_ranks(residuals, "residual")
        .agg(exact_quantile("residual", 0.5))
        .first()[0]
    )
    if threshold <= _ZERO_THRESHOLD * (ols.total_squares / ols.n) ** 0.5:
        return create_literal_df(rows.sparkSession, [], schema)

    def huber_loss(prediction: Column) -> Loss:
        error = prediction - F.col(target)
        clipped_error = F.greatest(F.least(error, F.lit(threshold)), F.lit(-threshold))
        curvature = F.when(clipped_error == error, 1.0).otherwise(
            _HUBER_TAIL_CURVATURE * clipped_error / error
        )
        return Loss(
            clipped_error * (error - clipped_error / 2), clipped_error, curvature
        )

    objective = _Objective(rows, features, ols.means, huber_loss)
    start = np.r_[ols.intercept + ols.slopes @ ols.means, ols.slopes]
    solution = objective.descend(
        start,
        lambda point: -point.gradient @ point.step <= _HUBER_TOLERANCE * point.loss,
    )
    if solution is None:
        raise ArithmeticError(
            "the robust fit stalled before it converged; the features may be nearly collinear"
        )
    terms = zip(
        [INTERCEPT.name, *features],
        (objective.uncentring() @ solution.weights).tolist(),
    )
    return create_literal_df(
        rows.sparkSession, ((*term, ols.n, threshold) for term in terms), schema
    )


def fit_logistic(rows: DataFrame, outcome: str, features: Sequence[str]) -> DataFrame:
    """Fit a maximum-likelihood logistic regression and return each ``term``'s coefficient and standard error.

    ``outcome`` must be boolean. Rows with identical features are pre-aggregated. If the features are collinear or
    separate the outcomes, no unique finite maximum exists: ``converged`` is then false and the estimates are null.
    """
    grouped_counts = rows.groupBy(*features).agg(
        F.count("*").alias("_trials"), F.count_if(outcome).alias("_successes")
    )
    grouped_counts = materialize(grouped_counts)
    n, successes = (
        count or 0
        for count in grouped_counts.agg(F.sum("_trials"), F.sum("_successes")).first()
    )
    moments = compute_moments(grouped_counts, [*features, "_trials"])
    estimates = None
    if 0 < successes < n and moments.fit("_trials", features).unique:
        estimates = _maximise_likelihood(
            grouped_counts, features, moments, np.log(successes / (n - successes))
        )
    terms = zip(
        [INTERCEPT.name, *features], estimates or [(None, None)] * (len(features) + 1)
    )
    return create_literal_df(
        rows.sparkSession,
        ((name, n, *estimate, estimates is not None) for name, estimate in terms),
        "term string, n bigint, coefficient double, std_error double, converged boolean",
    )


def fit_ridge_logistic(
    rows: DataFrame, outcome: str, features: Sequence[str], penalty: float = 1.0
) -> DataFrame:
    """Fit an L2-regularised logistic regression of a boolean ``outcome``, loadable with ``LinearModel.from_table``.

    Adding ``penalty / 2`` times the squared weights to the loss guarantees a unique finite solution, even for
    empty input. ``rows`` is scanned once per iteration and must not contain nulls.
    """
    trials = rows.withColumns(
        {"_trials": F.lit(1), "_successes": F.col(outcome).cast("int")}
    )
    n, *means = rows.agg(F.count("*"), *map(F.avg, features)).first()
    weights = np.zeros(len(features) + 1)
    if n:
        objective = _Objective(
            trials, features, np.array(means), _logistic_loss, penalty
        )
        solution = objective.descend(
            weights,
            lambda point: -point.gradient @ point.step <= _LOSS_TOLERANCE * point.loss,
        )
        if solution is None:
            raise ArithmeticError("the logistic fit stalled before it converged")
        weights = objective.uncentring() @ (solution.weights + solution.step)
    terms = (
        (name, None, weight)
        for name, weight in zip(
            [INTERCEPT.name, *features], weights.tolist(), strict=True
        )
    )
    return create_literal_df(
        rows.sparkSession, terms, "feature string, level string, coefficient double"
    )


def _logistic_loss(log_odds: Column) -> Loss:
    successes = F.col("_successes")
    failures = F.col("_trials") - F.col("_successes")
    p_success = 1 / (1 + F.exp(-log_odds))
    p_failure = 1 / (1 + F.exp(log_odds))
    log_loss = F.col("_trials") * F.log1p(F.exp(-F.abs(log_odds)))
    log_loss += F.when(log_odds > 0, failures).otherwise(successes) * F.abs(log_odds)
    return Loss(
        log_loss,
        failures * p_success - successes * p_failure,
        F.col("_trials") * p_success * p_failure,
    )


def _maximise_likelihood(
    grouped_counts: DataFrame,
    features: Sequence[str],
    moments: Moments,
    base_log_odds: float,
) -> list[tuple[float, float]] | None:
    num_features = len(features)
    cholesky_factor = np.eye(num_features + 1)
    cholesky_factor[1:, 1:] = np.linalg.cholesky(
        moments.scatter[:num_features, :num_features] / moments.n
    )
    whitening = np.linalg.inv(cholesky_factor)

    def is_separated(point: _NewtonIterate) -> bool:
        curvatures = np.linalg.eigvalsh(whitening @ point.hessian @ whitening.T)
        return curvatures[0] <= _MIN_CURVATURE * max(curvatures[-1], 1.0)

    def has_converged(point: _NewtonIterate) -> bool:
        return np.linalg.norm(cholesky_factor.T @ point.step) <= _LOGISTIC_TOLERANCE

    objective = _Objective(
        grouped_counts, features, moments.means[:num_features], _logistic_loss
    )
    solution = objective.descend(
        np.r_[base_log_odds, np.zeros(num_features)],
        lambda point: is_separated(point) or has_converged(point),
    )
    if solution is None or is_separated(solution):
        return None
    uncentring = objective.uncentring()
    std_errors = np.sqrt(
        np.diag(uncentring @ np.linalg.inv(solution.hessian) @ uncentring.T)
    )
    return list(
        zip(
            (uncentring @ (solution.weights + solution.step)).tolist(),
            std_errors.tolist(),
        )
    )
