"""Measure pairwise association between categorical columns.

Pearson's chi-square statistic is defined over the full contingency table of two columns. Only
observed combinations are computed: each unobserved one contributes exactly its expected count, and
all expected counts sum to the number of cases.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from coppice.operators.frames import SizedFrame, literal_rows, materialize
from coppice.operators.joins import lookup_join
from coppice.operators.marginals import sum_per_combination, sum_per_value

# Multiply counts as decimals because their products can overflow a long.
_WIDE_COUNT = "decimal(18,0)"
_PAIR_SCHEMA = """places array<int>, first_column string, second_column string,
    first_values bigint, second_values bigint"""


def compute_associations(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute chi-square and Cramér's V for each pair of ``columns`` from cell counts (``size``)."""
    materialized = materialize(cells, cases=F.sum("size"))
    n_cases = lit(materialized.totals["cases"]).cast(_WIDE_COUNT)
    column_idx = col("term.place")
    marginals = materialize(
        sum_per_value(materialized.frame).select(
            struct("place", "value").alias("term"), "size"
        ),
        value_counts=array(*(count_if(column_idx == i) for i in range(len(columns)))),
    )
    statistics = _compute_chi_squares(
        sum_per_combination(materialized.frame, len(columns), 2), marginals, n_cases
    )
    pairs = _build_column_pairs(
        cells.sparkSession, columns, list(marginals.totals["value_counts"])
    )

    min_dof = least("first_values", "second_values") - 1
    chi_square = col("chi_square")
    cramers_v = least(sqrt(try_divide(chi_square, n_cases * min_dof)), lit(1.0))
    return (
        pairs.join(statistics, "places", "left")
        .withColumn("chi_square", when(min_dof > 0, chi_square).otherwise(0.0))
        .withColumn("cramers_v", when(min_dof > 0, cramers_v))
        .drop("places")
    )


def _compute_chi_squares(
    observed: DataFrame, marginals: SizedFrame, n_cases: Column
) -> DataFrame:
    """Compute chi-square for each pair of column indices (``places``) from the observed counts."""
    for i, name in enumerate(("first_margin", "second_margin")):
        join_key = expr(f"struct(places[{i}] AS place, values[{i}] AS value)")
        observed = observed.withColumn("term", join_key)
        observed = lookup_join(
            observed, marginals.renamed("term", name), ["term"], "inner"
        )

    marginal_product = col("first_margin").cast(_WIDE_COUNT) * col(
        "second_margin"
    ).cast(_WIDE_COUNT)
    expected = marginal_product.cast("double") / n_cases
    observed_contribution = F.sum((col("size") - expected) ** 2 / expected)
    unobserved_contribution = (n_cases * n_cases - F.sum(marginal_product)).cast(
        "double"
    ) / n_cases
    return observed.groupBy("places").agg(
        (observed_contribution + unobserved_contribution).alias("chi_square")
    )


def _build_column_pairs(
    spark: SparkSession, columns: Sequence[str], cardinalities: Sequence[int]
) -> DataFrame:
    rows = (
        {
            "places": [first, second],
            "first_column": columns[first],
            "second_column": columns[second],
            "first_values": cardinalities[first],
            "second_values": cardinalities[second],
        }
        for first, second in combinations(range(len(columns)), 2)
    )
    return literal_rows(spark, rows, _PAIR_SCHEMA)
