"""Adjusted odds ratios from a ridge-penalised logistic regression.

The coefficients are the output here, so they must be exact. Newton's method converges in a few
iterations of one aggregation each, whereas MLlib's solver needs dozens and stops at lower precision.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, stddev_pop

from wardflow.operators.frames import create_literal_df, quoted

# Convergence is quadratic: the error after a Newton step is roughly the square of the step size.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def compute_odds_ratios(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Compute the odds ratio of `label` per standard deviation of each predictor, and the intercept's odds.

    Missing values are imputed with the mean. The fit minimises the summed log loss plus half the squared
    coefficients, which has a unique optimum even for collinear predictors such as the coma scale scores.
    All ratios are null unless both classes occur. `df` is scanned repeatedly, so it should be materialized.
    """
    values = df.unpivot([], ["label", *predictors], "term", "value").filter(
        "value IS NOT NULL"
    )
    summary = values.groupBy("term").agg(
        count("*").alias("observed"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
        expr("min(value) < max(value) AS varies"),
    )
    stats = {row.term: row for row in summary.collect()}
    z_score_exprs = {
        term: f"coalesce(({quoted(term)} - {row.mean}D) / {row.deviation}D, 0D)"
        for term, row in stats.items()
        if term != "label" and row.varies and 0 < row.deviation < math.inf
    }

    ratios = dict.fromkeys(["intercept", *predictors])
    if "label" in stats and stats["label"].varies:
        terms = {"intercept": "1D"} | z_score_exprs
        examples = df.selectExpr("label", f"array({', '.join(terms.values())}) AS x")
        coefficients = dict(
            zip(terms, _minimise_log_loss(examples, len(terms)), strict=True)
        )
        ratios = {term: math.exp(coefficients.get(term, 0.0)) for term in ratios}
    observed_counts = {
        "intercept" if term == "label" else term: row.observed
        for term, row in stats.items()
    }
    result_rows = [
        (term, observed_counts.get(term, 0), ratio) for term, ratio in ratios.items()
    ]
    return create_literal_df(
        df.sparkSession,
        result_rows,
        "term string, observed_count bigint, odds_ratio double",
    )


def _minimise_log_loss(examples: DataFrame, num_terms: int) -> np.ndarray:
    """Minimise the penalised log loss by Newton's method from zero, halving any step that increases the loss."""
    penalty = np.diag([0.0] + [1.0] * (num_terms - 1))
    best_weights = np.zeros(num_terms)
    step = np.zeros(num_terms)
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        weights = best_weights - step
        loss, gradient, hessian = _log_loss(examples, weights)
        loss += weights @ penalty @ weights / 2
        if loss > best_loss and not math.isclose(loss, best_loss):
            step /= 2
            continue
        best_weights, best_loss = weights, loss
        step = np.linalg.solve(hessian + penalty, gradient + penalty @ weights)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return best_weights - step
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


def _log_loss(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log loss, gradient and Hessian at `weights`, collecting one row per coefficient."""
    weights_sql = ", ".join(f"{weight}D" for weight in weights)
    margin_sql = f"aggregate(zip_with(x, array({weights_sql}), (a, b) -> a * b), 0D, (a, b) -> a + b)"
    scored = examples.selectExpr("*", f"{margin_sql} AS margin").selectExpr(
        "*",
        "1 / (1 + exp(-margin)) AS p",
        "greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin AS loss",
    )
    hessian_row_sql = ", ".join(
        f"sum(p * (1 - p) * own * x[{index}])" for index in range(len(weights))
    )
    sums = (
        scored.selectExpr("*", "posexplode(x) AS (term, own)")
        .groupBy("term")
        .agg(
            F.sum("loss"),
            expr("sum((p - label) * own)"),
            expr(f"array({hessian_row_sql})"),
        )
    )
    _, losses, gradient, hessian = zip(*sorted(sums.collect()), strict=True)
    return losses[0], np.array(gradient), np.array(hessian)
