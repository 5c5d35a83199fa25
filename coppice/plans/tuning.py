"""Parameter tuning and ablation jobs for profile settings, features and sources.

Each job builds multiple profile sets from a single scan of the case table.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
    zeroifnull,
)

from coppice.defaults import DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import OutcomeCounts, count_outcomes, indicator
from coppice.functions.paths import name_at, parent_path
from coppice.operators.feature_orders import build_variant_profiles, reorder_paths
from coppice.operators.frames import literal_rows, materialize
from coppice.operators.greedy_order import order_features_greedily
from coppice.operators.matching import RuleBook
from coppice.operators.sweep import sweep_variants, sweep_thresholds
from coppice.operators.tree import aggregate_cells, count_groups
from coppice.settings import CHANCE, INBETWEEN, RISK, ProfileSettings
from coppice.sources.tables import read_table


def threshold_grid(
    spark: SparkSession,
    data_dir: str,
    chance_max_hits: Sequence[float] = (1, 2, 3),
    chance_max_refusals: Sequence[float] = (5, 8),
    risk_min_hits: Sequence[float] = (10, 12, 15),
    min_group_sizes: Sequence[int] = (25, 100),
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Run a grid search over thresholds and minimum group sizes to compare their coverage.

    Returns one row per combination, with the profile, case and hit counts for both chance and risk
    profiles.
    """
    param_names = (
        "chance_max_hit",
        "chance_max_refusal",
        "risk_min_hit",
        "min_group_size",
    )
    grid = list(
        product(chance_max_hits, chance_max_refusals, risk_min_hits, min_group_sizes)
    )
    variants = [replace(settings, **dict(zip(param_names, values))) for values in grid]
    totals = _totals_per_variant(read_table(spark, data_dir, "applications"), variants)
    param_exprs = (
        f"array({', '.join(map(str, values))})[variant] AS {name}"
        for name, values in zip(param_names, zip(*grid))
    )
    return totals.selectExpr(*param_exprs, "*").drop("variant", "all_rows")


def tune_risk_threshold(
    spark: SparkSession,
    data_dir: str,
    capacities: Sequence[float] = (2, 5, 10, 20),
    thresholds: Sequence[float] = range(3, 51),
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Find the lowest risk threshold that stays within each capacity for intensive review.

    A capacity is the maximum percentage of cases that risk profiles may cover. Pruning can make
    coverage increase with the threshold, so the search is exhaustive. The result columns are null
    if no threshold satisfies a capacity.
    """
    thresholds = sorted(thresholds)
    variants = [replace(settings, risk_min_hit=threshold) for threshold in thresholds]
    threshold = get(lit(thresholds), "variant").alias("risk_min_hit")
    candidate = struct(threshold, "risk_profiles", "risk_rows", "risk_hits")
    within_capacity = 100 * col("risk_rows") <= col("capacity") * col("all_rows")
    return (
        _totals_per_variant(read_table(spark, data_dir, "applications"), variants)
        .withColumn("capacity", explode(lit(list(capacities))))
        .groupBy("capacity")
        .agg(F.min(when(within_capacity, candidate)).alias("lowest"))
        .select("capacity", "lowest.*")
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Measure the impact of each feature by rebuilding the profiles without it.

    Returns one row per ``left_out`` feature, with that variant's totals and ``changed_rows``, the
    number of cases whose type differs from the baseline built with all features.
    """
    features = settings.features
    feature_orders = [
        tuple(name for name in features if name != left_out) for left_out in features
    ]
    variants = dict(
        enumerate(
            replace(settings, features=order) for order in (*feature_orders, features)
        )
    )
    cases = read_table(spark, data_dir, "applications")
    cells = materialize(
        aggregate_cells(cases, features, count_outcomes(settings))
    ).frame
    profiles = build_variant_profiles(cells, features, variants)
    rule_book = RuleBook.of_paths(
        profiles, ["profile_type", "size", "hits"], by=["variant"]
    )

    # Only re-match cases that have a baseline profile. Newly matched cases are derived by
    # subtracting the ones that still match from each variant's total.
    baseline = rule_book.all_matches(
        cells.select("path", "size", lit(len(feature_orders)).alias("variant"))
    )
    ablated = reorder_paths(
        baseline.select("path", "size", "rule.profile_type"), features, feature_orders
    )
    size, new_type = col("size"), col("new_type")
    transition_counts = (
        rule_book.with_type(
            ablated.withColumnRenamed("order_number", "variant"), "new_type"
        )
        .groupBy("variant")
        .agg(
            F.sum(when(new_type != col("profile_type"), size)).alias("lost_their_type"),
            F.sum(when(new_type != INBETWEEN, size)).alias("still_typed"),
        )
    )
    newly_matched_count = col("chance_rows") + col("risk_rows") - col("still_typed")
    totals = (
        rule_book.rules.frame.select("variant", "rule.*")
        .groupBy("variant")
        .agg(*_type_totals())
    )
    variant_labels = (
        {"variant": index, "left_out": name} for index, name in enumerate(features)
    )
    return (
        literal_rows(spark, variant_labels, "variant bigint, left_out string")
        .join(totals, "variant", "left")
        .join(transition_counts, "variant", "left")
        .fillna(0)
        .withColumn("changed_rows", col("lost_their_type") + newly_matched_count)
        .drop("variant", "chance_hits", "lost_their_type", "still_typed")
    )


def source_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Measure the impact of each source by rebuilding the profiles without its reports.

    A hit is not counted if the ``left_out`` source was the only one to report it. Returns case
    counts by source, ``old_type`` (baseline with all sources) and ``new_type`` (without the source).
    """
    source_flags = [zeroifnull(indicator(name)) > 0 for name in settings.source_columns]
    source_count = sum(flag.cast("int") for flag in source_flags)
    has_one_source = (indicator(settings.hit_column) == 1) & (source_count == 1)
    cases = read_table(spark, data_dir, "applications").withColumn(
        "_one_source", has_one_source
    )
    exclusive_hits = {
        f"sole_{index}": col("_one_source") & flag
        for index, flag in enumerate(source_flags)
    }
    count_exprs = [
        count_if(is_exclusive).alias(name)
        for name, is_exclusive in exclusive_hits.items()
    ]

    baseline = OutcomeCounts.named()
    variant_counts = [
        baseline,
        *(replace(baseline, hits=baseline.hits - col(name)) for name in exclusive_hits),
    ]
    sweep = sweep_variants(
        count_groups(cases, settings, settings.all_depths, count_exprs),
        [counts.profile_type(settings) for counts in variant_counts],
        settings.min_depth,
    )
    # All variants share the same nodes, so cases with the same deepest node change type together.
    # Their count is the node's size minus the sum of its children's sizes.
    residual_counts = (
        sweep.groups.withColumn("parent", parent_path())
        .selectExpr("stack(2, path, size, parent, -size) AS (path, size)")
        .groupBy("path")
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )
    rule_book = RuleBook.of_paths(sweep.profiles, ["profile_type"], by=["variant"])
    baseline_types = rule_book.with_type(
        residual_counts.withColumn("variant", lit(0)), "old_type"
    )
    per_source = baseline_types.withColumn(
        "variant", explode(lit(list(range(1, len(variant_counts)))))
    )
    left_out = name_at(settings.source_columns, col("variant") - 1).alias("left_out")
    return (
        rule_book.with_type(per_source, "new_type")
        .groupBy(left_out, "old_type", "new_type")
        .agg(F.sum("size").alias("row_count"))
    )


def greedy_feature_order(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Propose a feature order by greedily selecting the feature that best separates hits per layer.

    Returns one row per ``step``, with the selected ``feature``, the conditional ``entropy`` of hits
    in bits, and the number of ``cells`` after the split.
    """
    labelled_cases = read_table(spark, data_dir, "applications").dropna(
        subset=[settings.hit_column]
    )
    cells = aggregate_cells(labelled_cases, settings.features, count_outcomes(settings))
    choices = order_features_greedily(cells, settings.features, settings.min_group_size)
    steps = (
        {"step": step, **choice._asdict()} for step, choice in enumerate(choices, 1)
    )
    return literal_rows(
        spark, steps, "step int, feature string, entropy double, cells bigint"
    )


def _type_totals() -> list[Column]:
    """Return aggregate expressions for the profile, row and hit counts of chance and risk profiles."""
    return [
        expr(
            f"sum(if(profile_type = '{profile_type}', {value}, 0)) AS {profile_type}_{metric}"
        )
        for metric, value in (("profiles", "1"), ("rows", "size"), ("hits", "hits"))
        for profile_type in (CHANCE, RISK)
    ]


def _totals_per_variant(
    cases: DataFrame, variants: Sequence[ProfileSettings]
) -> DataFrame:
    """Compute totals and ``all_rows`` for variants that differ only in thresholds and group size."""
    base_settings = min(variants, key=lambda settings: settings.min_group_size)
    sweep = sweep_thresholds(
        count_groups(cases, base_settings, [0, *base_settings.profile_depths]), variants
    )
    root_size = when(col("profile_type") == INBETWEEN, col("size"))
    return (
        sweep.profiles.unionByName(sweep.roots)
        .groupBy("variant")
        .agg(*_type_totals(), F.sum(root_size).alias("all_rows"))
    )
