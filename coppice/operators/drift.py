"""Population stability index (PSI) per feature, between a baseline and groups of recent cases.

PSI is the sum of ``(a - b) * ln(a / b)`` over all values seen in either dataset, where ``a`` and
``b`` are a value's proportions after additive smoothing of both counts by 0.5. This equals the mean
of ``ln(recent_count / baseline_count)`` over the recent cases minus its mean over the baseline, so
it can be computed from sums over the counts alone.

To avoid a cross join of groups and values, the sums are computed once assuming that every baseline
value is absent, and then adjusted for the values present in each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.marginals import sum_per_value

_SMOOTHING = 0.5


def compute_drift(
    baseline: DataFrame, recent: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compare each ``by`` group of ``recent`` with ``baseline``; both need ``path`` and ``size``.

    Returns one row per group and path index (``place``), with ``cases``, ``stability_index``, and
    counts of values missing from the baseline (``new_values``) and their cases
    (``new_value_cases``).
    """
    join_key = struct("place", "value").alias("term")
    baseline_count = col("then")
    recent_count = col("now")
    zero = lit(0)

    baseline_values = sum_per_value(baseline.select("path", "size"))
    lookup = materialize(baseline_values.select(join_key, col("size").alias("then")))
    per_feature = lookup.frame.groupBy("term.place").agg(
        count("*").alias("known_values"),
        F.sum(baseline_count).alias("known_cases"),
        _log_ratio_sums(zero, baseline_count).alias("if_all_absent"),
    )
    recent_values = sum_per_value(recent.select(*by, "path", "size"), by)
    per_group = (
        lookup_join(
            recent_values.select(*by, join_key, col("size").alias("now")),
            lookup,
            ["term"],
        )
        .groupBy(*by, "term.place")
        .agg(
            F.sum(recent_count).alias("cases"),
            count_if(baseline_count.isNull()).alias("new_values"),
            F.sum(when(baseline_count.isNull(), recent_count).otherwise(0)).alias(
                "new_value_cases"
            ),
            count(baseline_count).alias("shared_values"),
            _log_ratio_sums(recent_count, zeroifnull(baseline_count)).alias("present"),
            _log_ratio_sums(zero, baseline_count).alias("if_shared_absent"),
        )
    )
    psi = _mean_log_ratio("now", "cases") - _mean_log_ratio("then", "known_cases")
    # Safe to broadcast: one row per feature.
    return (
        per_group.join(broadcast(per_feature), "place", "left")
        .fillna(0, ["known_values", "known_cases"])
        .withColumn("stability_index", greatest(psi, lit(0.0)))
        .select(
            *by, "place", "cases", "new_values", "new_value_cases", "stability_index"
        )
    )


def _log_ratio_sums(recent: Column, baseline: Column) -> Column:
    """Sum the log ratios weighted by each side's smoothed counts, ignoring null counts."""
    recent = recent + _SMOOTHING
    baseline = baseline + _SMOOTHING
    log_ratio = log(recent / baseline)
    return struct(
        F.sum(recent * log_ratio).alias("now"),
        F.sum(baseline * log_ratio).alias("then"),
    )


def _mean_log_ratio(side: str, count_col: str) -> Column:
    has_absent_values = col("shared_values") < col("known_values")
    absent_sum = col("if_all_absent")[side] - zeroifnull(col("if_shared_absent")[side])
    weight = col(count_col) + _SMOOTHING * (col("known_values") + col("new_values"))
    return (
        col("present")[side] + when(has_absent_values, absent_sum).otherwise(0.0)
    ) / weight
