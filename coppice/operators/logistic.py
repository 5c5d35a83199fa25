"""L2-regularised logistic regression for a small number of inputs, solved by Newton's method.

It converges to the exact optimum in a few passes, regardless of how the inputs are scaled.
"""

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)

_TOLERANCE = 1e-5
# Maximum change to any coefficient per step, to keep early steps from overshooting.
_MAX_STEP_SIZE = 2.0


def fit_logistic(
    examples: DataFrame, num_inputs: int, max_steps: int = 100
) -> list[float]:
    """Minimise the negative log-likelihood plus half the sum of the squared coefficients.

    Each example has an ``inputs`` array of length ``num_inputs``, a count of ``cases`` and a count
    of ``positive`` cases. Runs one aggregation per step and logs whether the fit converged.
    """
    pairs = list(combinations_with_replacement(range(num_inputs), 2))
    gradient_exprs = (
        f"sum((cases * chance - positive) * get(inputs, {i}))"
        for i in range(num_inputs)
    )
    hessian_exprs = (
        f"sum(spread * get(inputs, {i}) * get(inputs, {j}))" for i, j in pairs
    )
    sums = [f"array({', '.join(terms)})" for terms in (gradient_exprs, hessian_exprs)]

    coefficients = np.zeros(num_inputs)
    for step in range(1, max_steps + 1):
        scored = with_probability(examples, coefficients.tolist())
        totals = scored.selectExpr(
            "*", "cases * chance * (1 - chance) AS spread"
        ).selectExpr(*sums)
        gradient, hessian_upper = (
            np.nan_to_num(np.array(part, float)) for part in totals.first()
        )
        hessian = np.eye(num_inputs)
        for (i, j), value in zip(pairs, hessian_upper):
            hessian[j, i] = hessian[i, j] = hessian[i, j] + value
        newton_step = np.linalg.solve(hessian, gradient + coefficients)
        step_size = np.abs(newton_step).max()
        coefficients -= newton_step / max(1, step_size / _MAX_STEP_SIZE)
        if step_size < _TOLERANCE:
            log.info("the fit converged in %d steps", step)
            break
    else:
        log.warning("the fit has not converged after %d steps", max_steps)
    return coefficients.tolist()


def with_probability(df: DataFrame, coefficients: list[float]) -> DataFrame:
    """Add the predicted probability as ``chance``. Requires an ``inputs`` column."""
    terms = (f"get(inputs, {i}) * {weight!r}D" for i, weight in enumerate(coefficients))
    probability = expr(f"1 / (1 + exp(-({' + '.join(terms)}))) AS chance")
    return df.select("*", probability)
