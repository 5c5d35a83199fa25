"""Time series over calendar days and periods.

Cases are pre-aggregated by group and date. The subsequent windows hold one row per date, so their
size depends on the date range rather than the number of cases.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    lag,
    least,
    lit,
    product,
)


def count_open_cases_per_day(
    intervals: DataFrame, by: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Return the ``open_cases`` count and the oldest open case's age per group and ``work_date``.

    A case is open from ``opened`` (inclusive) to ``closed`` (exclusive), or indefinitely if
    ``closed`` is null. Dates with no open cases are omitted.
    """
    start_date = lit(first_day.isoformat()).cast("date")
    num_days = (last_day - first_day).days + 1
    day_offsets = intervals.select(
        *by,
        datediff("opened", start_date).alias("opened"),
        least(datediff("closed", start_date), lit(num_days)).alias("closed"),
    ).filter("closed > greatest(opened, 0)")
    events_expr = "stack(2, opened, 1, closed, closed, -1, NULL) AS (day, step, until)"
    daily_deltas = (
        day_offsets.selectExpr(*by, events_expr)
        .groupBy(*by, "day")
        .agg(F.sum("step").alias("step"), F.max("until").alias("until"))
    )

    # The cases opened on a given day are the oldest from when all earlier cases have closed until
    # the last of them closes. These ranges are disjoint and cover exactly the days with open cases.
    # Each day therefore emits one output row per day in its range, plus one row with its net change.
    day_window = Window.partitionBy(*by).orderBy("day")
    latest_prior_close = F.max("until").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    day_range_expr = "if(since < until, sequence(since, until - 1), array())"
    timeline = (
        daily_deltas.withColumn("since", greatest("day", latest_prior_close, lit(0)))
        .selectExpr("*", f"explode(array_append({day_range_expr}, NULL)) AS oldest_on")
        .selectExpr(
            *by,
            "coalesce(oldest_on, day) AS day",
            "if(oldest_on IS NULL, step, 0) AS step",
            "oldest_on - day AS oldest_days",
        )
    )
    return timeline.select(
        date_add(start_date, col("day")).alias("work_date"),
        *by,
        F.sum("step").over(day_window).alias("open_cases"),
        "oldest_days",
    ).filter("oldest_days IS NOT NULL")


def build_life_table(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the Kaplan-Meier estimate of the cumulative hit rate at each ``period_index``.

    Each case is observed until its ``last_period``, where it either ``ends_in_hit`` or is censored.
    """
    period_window = Window.partitionBy(*by).orderBy("last_period")
    at_risk_window = period_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    periods = (
        observations.groupBy(*by, "last_period")
        .agg(count("*").alias("ending"), count_if("ends_in_hit").alias("hits"))
        .withColumn("at_risk", F.sum("ending").over(at_risk_window))
        .withColumn("previous", lag("last_period", 1, -1).over(period_window))
        .selectExpr("*", "explode(sequence(previous + 1, last_period)) AS period_index")
        .selectExpr(
            *by,
            "period_index",
            "at_risk",
            "if(period_index = last_period, hits, 0) AS first_hits",
        )
    )
    running_window = Window.partitionBy(*by).orderBy("period_index")
    survival_probability = product(expr("1 - first_hits / at_risk")).over(
        running_window
    )
    return periods.withColumn("cumulative_hit_rate", 1 - survival_probability)
