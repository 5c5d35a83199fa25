"""Bootstrap resampling of a group's profile type from aggregated counts instead of rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count_if

from coppice.functions.outcomes import indicator
from coppice.settings import CHANCE, ProfileSettings

# Hit and refusal are each true, false or null, giving a 3x3 contingency table.
_OUTCOME_STATES = (1, 0, None)
CONTINGENCY_COLUMNS = tuple(
    f"kind_{index}" for index in range(len(_OUTCOME_STATES) ** 2)
)


def count_joint_outcomes(settings: ProfileSettings) -> list[Column]:
    """Return the ``CONTINGENCY_COLUMNS`` aggregates: hit by refusal counts, in row-major order."""
    hit = indicator(settings.hit_column)
    refusal = indicator(settings.refusal_column)
    conditions = [
        hit.eqNullSafe(row) & refusal.eqNullSafe(col)
        for row in _OUTCOME_STATES
        for col in _OUTCOME_STATES
    ]
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONTINGENCY_COLUMNS, conditions)
    ]


def bootstrap_type_stability(
    settings: ProfileSettings, num_resamples: int, seed: int
) -> Column:
    """Return the fraction of resamples in which a chance or risk group keeps its ``profile_type``.

    Sampling rows with replacement is a multinomial draw over ``CONTINGENCY_COLUMNS``, so the cost
    does not depend on group size. The RNG is seeded with the counts, which makes the result
    deterministic across partitionings and task retries.
    """
    max_hit = settings.chance_max_hit / 100
    max_refusal = settings.chance_max_refusal / 100
    min_hit = settings.risk_min_hit / 100

    def compute_positive_rate(state_counts: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            return state_counts[:, 0] / (state_counts[:, 0] + state_counts[:, 1])

    def estimate_stability(counts: tuple[int, ...], is_chance: bool) -> float:
        size = sum(counts)
        rng = np.random.default_rng([seed, *counts])
        samples = rng.multinomial(size, np.divide(counts, size), num_resamples).reshape(
            num_resamples, 3, 3
        )
        hit_rate = compute_positive_rate(samples.sum(axis=2))
        refusal_rate = compute_positive_rate(samples.sum(axis=1))
        chance_mask = (hit_rate <= max_hit) & (refusal_rate <= max_refusal)
        return np.mean(
            chance_mask if is_chance else ~chance_mask & (hit_rate >= min_hit)
        )

    @arrow_udf("double")
    def estimate_stability_udf(counts: pa.Array, is_chance: pa.Array) -> pa.Array:
        groups = list(zip(map(tuple, counts.to_pylist()), is_chance.to_pylist()))
        # Small groups often have identical counts, so estimate each distinct input only once.
        estimates = {group: estimate_stability(*group) for group in set(groups)}
        return pa.array([estimates[group] for group in groups], pa.float64())

    return estimate_stability_udf(
        array(*CONTINGENCY_COLUMNS), F.col("profile_type") == CHANCE
    )
