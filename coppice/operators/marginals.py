"""Marginal totals per feature value or combination of values, for all features in one pass."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType


def sum_per_value(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the measure columns of ``cells`` per ``by``, feature index (``place``) and ``value``."""
    measures = [name for name in cells.columns if name not in (*by, "path")]
    return (
        cells.select(*by, posexplode("path").alias("place", "value"), *measures)
        .groupBy(*by, "place", "value")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def most_frequent_values(
    cells: DataFrame, feature_types: Sequence[DataType]
) -> DataFrame:
    """Return the non-null value with the largest total ``size`` per ``place`` as ``common_value``.

    Ties are broken by the smallest value, compared numerically for integer features.
    """
    is_integral = lit(
        [isinstance(data_type, IntegralType) for data_type in feature_types]
    )
    int_value = when(is_integral[col("place")], col("value").try_cast("bigint"))
    return (
        sum_per_value(cells.select("path", "size"))
        .filter("value IS NOT NULL")
        .groupBy("place")
        .agg(
            min_by("value", struct(-col("size"), int_value, "value")).alias(
                "common_value"
            )
        )
    )


def sum_per_combination(cells: DataFrame, num_features: int, k: int) -> DataFrame:
    """Sum the measure columns of ``cells`` per feature combination (``places``) and ``values``.

    Paths hold ``num_features`` values, and every combination of ``k`` features is aggregated.
    """
    measures = [name for name in cells.columns if name != "path"]
    arrays = (
        f"array({', '.join(map(str, combo))})"
        for combo in combinations(range(num_features), k)
    )
    combos = expr(f"array({', '.join(arrays)})")
    # Grouping by scalar columns is much cheaper than grouping by the two arrays.
    values = {f"value_{i}": get("path", get("places", i)) for i in range(k)}
    return (
        cells.select("*", posexplode(combos).alias("choice", "places"))
        .withColumns(values)
        .groupBy("choice", *values)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            combos[col("choice")].alias("places"),
            array(*values).alias("values"),
            *measures,
        )
    )
