"""Monitoring reports on incoming applications under the active profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    to_date,
)

from coppice.defaults import FEATURES
from coppice.functions.paths import name_at
from coppice.functions.times import period_start, whole_seconds_between
from coppice.operators.drift import compute_drift
from coppice.operators.frames import materialize
from coppice.operators.timelines import count_open_cases_per_day
from coppice.plans.inputs import (
    load_active_rules,
    count_applications_per_path,
    deduplicate_with_path,
    deduplicate_with_profile,
)
from coppice.sources.tables import read_table

_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications with a chance profile, a risk profile or none, per month and office.

    ``case_share`` is each type's share of the month and office total, and ``profiles_used`` counts
    the distinct profiles assigned. Falling coverage means that the profile set is becoming stale.
    """
    month = period_start("submitted_at", "month")
    arrivals = read_table(spark, data_dir, "arrivals").withColumn("month_start", month)
    month_office_window = Window.partitionBy("month_start", "office")
    return (
        deduplicate_with_profile(
            arrivals, load_active_rules(spark, data_dir), "month_start", "office"
        )
        .groupBy("month_start", "office", "profile_type")
        .agg(
            count("*").alias("cases"),
            count_distinct("profile_id").alias("profiles_used"),
        )
        .withColumn(
            "case_share", col("cases") / F.sum("cases").over(month_office_window)
        )
    )


def open_workload_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Count the undecided applications per day, office and profile type, for capacity planning.

    An application is open from its submission date (inclusive) to its first decision date
    (exclusive). Returns ``open_cases`` and the age of the oldest case for each day with open cases.
    """
    arrivals = read_table(spark, data_dir, "arrivals")
    dated_arrivals = arrivals.withColumn("opened", to_date("submitted_at"))
    open_dates = deduplicate_with_profile(
        dated_arrivals, load_active_rules(spark, data_dir), "office", "opened"
    )
    close_dates = (
        read_table(spark, data_dir, "decisions")
        .groupBy("application_id")
        .agg(to_date(F.min("decided_at")).alias("closed"))
    )
    intervals = open_dates.join(close_dates, "application_id", "left")
    return count_open_cases_per_day(
        intervals, ["office", "profile_type"], first_day, last_day
    )


def approx_handling_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate handling time percentiles per office and profile type.

    If profiles predict effort, historical cases matching a risk profile should show longer handling
    times. The median, p90 and p99 come from mergeable sketches, which avoids sorting each group.
    Cases with a decision time before their submission time are excluded.
    """
    seconds = whole_seconds_between(col("submitted_at"), col("decided_at"))
    decided_cases = read_table(spark, data_dir, "applications").filter(
        "decided_at >= submitted_at"
    )
    with_duration = decided_cases.withColumn("seconds", seconds)
    quantiles = percentile_approx(
        "seconds", [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        deduplicate_with_profile(
            with_duration, load_active_rules(spark, data_dir), "office", "seconds"
        )
        .groupBy("office", "profile_type")
        .agg(
            count("*").alias("cases"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(_PERCENTILES)),
        )
    )


def approx_frequent_unmatched(
    spark: SparkSession, data_dir: str, one_in: int = 2000
) -> DataFrame:
    """Find the most frequent feature combinations among arrivals that match no active profile.

    A combination of all features is included if it accounts for at least ``1 / one_in`` of the
    unmatched applications. Counts are exact: deduplication already costs more than the aggregation,
    so a sketch would save very little.
    """
    cells = count_applications_per_path(read_table(spark, data_dir, "arrivals"))
    unmatched = (
        load_active_rules(spark, data_dir)
        .with_best(cells, "rule")
        .filter("rule IS NULL")
    )
    path_counts = materialize(
        unmatched.selectExpr("path", "size AS cases"), total=F.sum("cases")
    )
    return path_counts.frame.filter(
        col("cases") * one_in >= lit(path_counts.totals["total"])
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between arrivals and the case table, per quarter and feature.

    The population ``stability_index`` is 0 for identical distributions. A rising index, or
    ``new_values`` not seen when the tree was built, means that the profiles should be rebuilt.
    """
    history = deduplicate_with_path(
        read_table(spark, data_dir, "applications"), FEATURES
    )
    quarter = period_start("submitted_at", "quarter")
    arrivals = read_table(spark, data_dir, "arrivals").withColumn(
        "quarter_start", quarter
    )
    recent = deduplicate_with_path(arrivals, FEATURES, "quarter_start")
    unit_size = {"size": lit(1)}
    drift = compute_drift(
        history.withColumns(unit_size), recent.withColumns(unit_size), ["quarter_start"]
    )
    with_feature_names = drift.withColumn("place", name_at(FEATURES, "place"))
    return with_feature_names.withColumnRenamed("place", "feature")
