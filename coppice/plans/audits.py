"""Audits of feature quality and of the fairness of the active profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    first,
    lit,
    posexplode,
    try_divide,
    when,
)

from coppice.defaults import FEATURES, DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import OutcomeCounts, count_outcomes
from coppice.functions.paths import feature_types, name_at
from coppice.functions.text import normalize_name
from coppice.operators.associations import compute_associations
from coppice.operators.frames import materialize
from coppice.operators.marginals import most_frequent_values, sum_per_value
from coppice.operators.tree import aggregate_cells
from coppice.plans.inputs import (
    load_active_rules,
    count_applications_per_path,
    deduplicate_with_profile,
)
from coppice.settings import CHANCE, RISK
from coppice.sources.tables import read_table


def audit_group_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk flag rates and error rates across audit groups under the active profiles.

    The audit group is never a feature, but features can be proxies for it. ``risk_ratio`` is a
    group's risk flag rate divided by that of all other applications. A false alarm is a flagged
    case with neither a hit nor a refusal, and a miss is a hit that was not flagged.
    """
    cases = read_table(spark, data_dir, "applications")
    rules = load_active_rules(spark, data_dir)
    is_risk = col("profile_type") == RISK
    is_negative = ~col("hit") & ~col("refused")
    group_stats = materialize(
        deduplicate_with_profile(cases, rules, "audit_group", "hit", "refused")
        .groupBy("audit_group")
        .agg(
            count("*").alias("cases"),
            count_if(col("profile_type") == CHANCE).alias("chances"),
            count_if(is_risk).alias("risks"),
            avg(when(is_negative, is_risk.cast("int"))).alias("false_alarm_rate"),
            avg(when(col("hit"), (~is_risk).cast("int"))).alias("miss_rate"),
        ),
        cases=F.sum("cases"),
        risks=F.sum("risks"),
    )
    other_totals = {
        name: lit(total or 0) - col(name) for name, total in group_stats.totals.items()
    }
    risk_share = col("risks") / col("cases")
    other_risk_share = try_divide(other_totals["risks"], other_totals["cases"])
    return group_stats.frame.select(
        "audit_group",
        "cases",
        (col("chances") / col("cases")).alias("chance_share"),
        risk_share.alias("risk_share"),
        try_divide(risk_share, other_risk_share).alias("risk_ratio"),
        "false_alarm_rate",
        "miss_rate",
    )


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise associations to find redundant features and proxies for the audit group.

    Returns one row per pair of columns, with Pearson's ``chi_square`` and ``cramers_v``. The latter
    ranges from 0 for independent columns to 1 when one determines the other.
    """
    columns = (*FEATURES, "audit_group")
    cells = count_applications_per_path(
        read_table(spark, data_dir, "applications"), columns
    )
    return compute_associations(cells, columns)


def feature_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feature value with its outcome rates and most frequent spelling.

    Values are spelling variants if they differ only in leading or trailing spaces, case or Unicode
    form. If ``main_spelling`` differs from the value, the tree splits what should be one group.
    """
    cases = read_table(spark, data_dir, "applications")
    value_counts = sum_per_value(
        aggregate_cells(cases, FEATURES, count_outcomes(DEFAULT_PROFILE_SETTINGS))
    )
    # Each window partition holds only the distinct spellings of a value, not the underlying rows.
    spelling_window = Window.partitionBy("place", "spelling").orderBy(
        desc("size"), "value"
    )
    counts = OutcomeCounts.named()
    return value_counts.withColumn("spelling", normalize_name(col("value"))).select(
        name_at(FEATURES, "place").alias("feature"),
        col("value").alias("feature_value"),
        counts.size.alias("row_count"),
        counts.hit_rate.alias("hit_rate"),
        counts.refusal_rate.alias("refusal_rate"),
        first("value").over(spelling_window).alias("main_spelling"),
    )


def single_feature_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile type transitions when one feature at a time is replaced with its mode.

    This measures the sensitivity to each feature in isolation. Returns the number of ``cases`` per
    feature, ``old_type`` and ``new_type``, for arrivals whose value differs from ``common_value``.
    """
    arrivals = read_table(spark, data_dir, "arrivals")
    rules = load_active_rules(spark, data_dir)
    cells = materialize(
        rules.with_type(count_applications_per_path(arrivals), "old_type")
    ).frame
    modes = most_frequent_values(
        cells, list(feature_types(arrivals, FEATURES).values())
    )
    flipped_path = concat(
        F.slice("path", 1, col("place")),
        array("common_value"),
        F.slice("path", col("place") + 2, len(FEATURES)),
    )
    # The modes are safe to broadcast: there is only one row per feature.
    flipped = (
        cells.select("*", posexplode("path").alias("place", "value"))
        .join(broadcast(modes), "place")
        .filter("NOT (value <=> common_value)")
        .withColumn("path", flipped_path)
    )
    feature = name_at(FEATURES, "place").alias("feature")
    return (
        rules.with_type(flipped, "new_type")
        .groupBy(feature, "old_type", "new_type", "common_value")
        .agg(F.sum("size").alias("cases"))
    )
