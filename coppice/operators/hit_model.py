"""Logistic regression that predicts hits, trained on cells (case counts per feature path).

Features are target-encoded as the log odds of each value's smoothed hit rate, so the model has one
weight per feature and there are no collisions between values, regardless of cardinality.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, col, count_if, log

from coppice.operators.frames import literal_rows, materialize
from coppice.operators.logistic import fit_logistic, with_probability
from coppice.operators.running import SUM, with_running_aggregates
from coppice.operators.value_rates import ValueRates, checkpoint_cells

_PARAMS_SCHEMA = (
    "width int, overall double, prior_cases int, coefficients array<double>"
)


@dataclass(frozen=True)
class HitModel:
    """Hit rates per feature value and the coefficients (intercept first, then one per feature)."""

    rates: ValueRates
    coefficients: list[float]

    @classmethod
    def train(cls, cells: DataFrame, num_features: int, prior_cases: int = 25) -> Self:
        """Fit the model to cells with ``size`` and ``hits`` columns.

        Each cell becomes two weighted examples, hits and non-hits, so the cost of an iteration is
        independent of the case count. Rates use leave-one-out encoding to prevent target leakage
        through rare values.
        """
        checkpointed = checkpoint_cells(cells)
        rates = ValueRates.of(
            checkpointed, num_features, min_size=1, prior_cases=prior_cases
        )
        unpivot_expr = "stack(2, 1, hits, 0, size - hits) AS (hit, cases)"
        outcomes = checkpointed.frame.selectExpr("path", unpivot_expr).filter(
            "cases > 0"
        )
        examples = _with_inputs(outcomes, rates, own_cases=1, own_hits=col("hit"))
        examples = materialize(
            examples.selectExpr("inputs", "cases", "hit * cases AS positive")
        )
        return cls(rates, fit_logistic(examples.frame, num_features + 1))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        counts = materialize(spark.read.parquet(f"{location}/counts"))
        *rate_params, coefficients = spark.read.parquet(f"{location}/numbers").first()
        return cls(ValueRates(counts, *rate_params), coefficients)

    def save(self, location: str) -> None:
        params = vars(self.rates) | {"coefficients": self.coefficients}
        counts = params.pop("counts").frame
        counts.write.parquet(f"{location}/counts")
        params_df = literal_rows(counts.sparkSession, [params], _PARAMS_SCHEMA)
        params_df.write.parquet(f"{location}/numbers")

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add the predicted hit probability as ``score``. Requires a ``path`` column."""
        scored = with_probability(_with_inputs(df, self.rates), self.coefficients)
        return scored.select(*df.columns, col("chance").alias("score"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` against the ``hit`` label, counting ties as half."""
    score_counts = scored.groupBy("score").agg(
        count_if("hit").alias("hits"), count_if(~col("hit")).alias("others")
    )
    ranked = with_running_aggregates(
        score_counts.withColumn("up_to", col("others")), [], ["score"], up_to=SUM
    )
    auc_expr = (
        "try_divide(sum(hits * (up_to - others / 2)), double(sum(hits)) * sum(others))"
    )
    return ranked.selectExpr(auc_expr).first()[0]


def _with_inputs(
    df: DataFrame, rates: ValueRates, own_cases: int = 0, own_hits: Column | int = 0
) -> DataFrame:
    def log_odds_ratio(size: Column, hits: Column) -> Column:
        rate = rates.rate(size - own_cases, hits - own_hits)
        return log(rate / (1 - rate)) - math.log(rates.overall / (1 - rates.overall))

    return rates.encode(df, log_odds_ratio).withColumn(
        "inputs", array_prepend("inputs", 1.0)
    )
