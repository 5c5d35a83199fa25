"""Quantile binning of numeric columns into categories that the tree can split on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from coppice.operators.frames import materialize
from coppice.operators.running import SUM, with_running_aggregates


def quantile_cuts(cases: DataFrame, column: str, num_bands: int) -> list[float]:
    """Return the exact cut points for ``num_bands`` equal-frequency bands.

    Cut ``k`` is the smallest value with at least ``k / num_bands`` of all non-null values at or
    below it. Returns an empty list if the column contains only nulls.
    """
    values = cases.select(col(column).alias("value")).dropna()
    counts = materialize(values.groupBy("value").count(), total=F.sum("count"))
    if not counts.rows or num_bands < 2:
        return []
    cumulative_counts = with_running_aggregates(counts.frame, [], ["value"], count=SUM)
    scaled_count = col("count") * num_bands
    total = counts.totals["total"]
    cuts = (
        F.min(when(scaled_count >= k * total, col("value")))
        for k in range(1, num_bands)
    )
    return list(cumulative_counts.agg(*cuts).first())


def assign_band(value: Column, cuts: Sequence[float]) -> Column:
    """Return 1 plus the number of ``cuts`` strictly below ``value``, preserving nulls."""
    return sum(((value > cut).cast("int") for cut in cuts), when(value.isNotNull(), 1))
