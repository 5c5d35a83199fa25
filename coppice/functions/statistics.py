"""Statistics computed from outcome counts."""

from pyspark.sql import Column
from pyspark.sql.functions import log2, nullifzero, sqrt, try_divide, when


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval: null for zero trials, exactly 0 or 1 at the extremes."""
    trials = nullifzero(trials)
    centre = successes + z * z / 2
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    denominator = trials + z * z
    lower = when(successes / trials == 0, 0.0).otherwise(
        (centre - margin) / denominator
    )
    upper = when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper


def total_entropy(successes: Column, trials: Column) -> Column:
    """Return the binary entropy in bits times the number of trials, or 0 for zero trials."""

    def entropy_term(count: Column) -> Column:
        return when(count > 0, count * log2(try_divide(trials, count))).otherwise(0.0)

    return entropy_term(successes) + entropy_term(trials - successes)
