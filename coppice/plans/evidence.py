"""Reports on the evidence supporting each profile and how well it generalises to unseen cases.

Each report rebuilds the profiles from the case table using the same rules as ``build_profiles``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from coppice.defaults import HISTORY_YEARS, DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import (
    COUNT_COLUMNS,
    OutcomeCounts,
    count_outcomes,
    indicator,
)
from coppice.functions.paths import feature_path, name_at
from coppice.functions.resampling import bootstrap_type_stability, count_joint_outcomes
from coppice.functions.statistics import wilson_interval
from coppice.functions.times import in_years_before, moment
from coppice.operators.descriptions import describe_profiles
from coppice.operators.frames import materialize
from coppice.operators.marginals import sum_per_combination
from coppice.operators.matching import RuleBook
from coppice.operators.pruning import find_profiles, select_profiles
from coppice.operators.sweep import sweep_variants
from coppice.operators.tree import aggregate_cells, count_groups, roll_up
from coppice.settings import RISK, ProfileSettings
from coppice.sources.tables import read_table, stable_row_hash


def profile_descriptions(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Describe each profile for case workers: its rule, its rates and the sources of its hits.

    Source labels come from ``hit_sources``. A high ``top_share`` means that a single source
    accounts for most of the profile's hits.
    """
    is_configured_source = col("source").isin(list(settings.source_columns))
    labels = dict(
        read_table(spark, data_dir, "hit_sources")
        .filter(is_configured_source)
        .collect()
    )
    profiles = find_profiles(read_table(spark, data_dir, "applications"), settings)
    return describe_profiles(profiles, settings, labels).select(
        "path",
        "profile_type",
        "source_labels",
        "source_hits",
        "top_share",
        "description",
    )


def profile_rate_intervals(
    spark: SparkSession,
    data_dir: str,
    z: float = 1.96,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Compute Wilson confidence intervals for each profile's hit and refusal rates.

    The default ``z`` gives 95% intervals. A profile is ``firm`` if its type is the same for all
    rates within the intervals; otherwise its type may be due to sampling noise.
    """
    counts = OutcomeCounts.named()
    hit_low, hit_high = wilson_interval(counts.hits, counts.hit_known, z)
    refusal_low, refusal_high = wilson_interval(
        counts.refusals, counts.refusal_known, z
    )
    hit_ci_above_min = hit_low >= settings.risk_min_hit / 100
    hit_ci_below_max = hit_high <= settings.chance_max_hit / 100
    refusal_ci_below_max = refusal_high <= settings.chance_max_refusal / 100
    is_significant = when(col("profile_type") == RISK, hit_ci_above_min).otherwise(
        hit_ci_below_max & refusal_ci_below_max
    )
    cases = read_table(spark, data_dir, "applications")
    return find_profiles(cases, settings.without_sources()).select(
        "path",
        "profile_type",
        hit_low.alias("hit_low"),
        hit_high.alias("hit_high"),
        refusal_low.alias("refusal_low"),
        refusal_high.alias("refusal_high"),
        is_significant.alias("firm"),
    )


def bootstrap_profile_stability(
    spark: SparkSession,
    data_dir: str,
    draws: int = 1000,
    seed: int = 0,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Estimate the probability that each profile keeps its type under bootstrap resampling.

    ``keep_chance`` is the fraction of ``draws`` resamples with replacement that get the same type.
    With the default ``draws``, its standard error is at most 0.016. Results are deterministic.
    """
    cases = read_table(spark, data_dir, "applications")
    profiles = find_profiles(
        cases, settings.without_sources(), count_joint_outcomes(settings)
    )
    stability = bootstrap_type_stability(settings, draws, seed)
    return profiles.select(
        "path", "profile_type", "size", stability.alias("keep_chance")
    )


def profile_concentration(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Measure how concentrated each profile's cases are in a few applicants or a single agency.

    Returns exact distinct counts of applicants, applicants with a hit, and agencies per profile.
    ``rest_hit_rate`` is the hit rate excluding the agency that submitted the most cases.
    """
    cases = read_table(spark, data_dir, "applications")
    profiles = find_profiles(cases, settings.without_sources())
    cases_with_path = cases.select(
        feature_path(cases, settings.features).alias("path"),
        indicator(settings.hit_column).alias("hit"),
        "applicant_id",
        "agency_id",
        # Distinguish duplicate rows so that a heavily duplicated case does not skew the join.
        stable_row_hash(cases).alias("row"),
    )
    # Unpivot each case into an applicant row and an agency row to aggregate both in one shuffle.
    party_counts = (
        RuleBook.of_paths(profiles, ["path", "profile_type"])
        .with_best(cases_with_path, "profile")
        .filter("profile IS NOT NULL")
        .selectExpr(
            "*", "stack(2, false, applicant_id, true, agency_id) AS (is_agency, party)"
        )
        .groupBy("profile.path", "profile.profile_type", "is_agency", "party")
        .agg(
            count("*").alias("size"),
            count("hit").alias("known"),
            zeroifnull(F.sum("hit")).alias("hits"),
        )
    )
    is_agency = col("is_agency")
    has_party_id = col("party").isNotNull()
    count_cols = ("size", "known", "hits")
    size_desc_key = struct((-col("size")).alias("rank"), "party", *count_cols)
    totals = party_counts.groupBy("path", "profile_type").agg(
        *(F.sum(when(is_agency, col(name))).alias(name) for name in count_cols),
        count_if(has_party_id & ~is_agency).alias("applicants"),
        count_if(has_party_id & ~is_agency & (col("hits") > 0)).alias("hit_applicants"),
        count_if(has_party_id & is_agency).alias("agencies"),
        F.min(when(has_party_id & is_agency, size_desc_key)).alias("top"),
    )
    return totals.selectExpr(
        "path",
        "profile_type",
        "size",
        "applicants",
        "hit_applicants",
        "agencies",
        "top.party AS top_agency_id",
        "top.size / size AS top_agency_share",
        "try_divide(hits - zeroifnull(top.hits), known - zeroifnull(top.known)) AS rest_hit_rate",
    )


def missed_risk_groups(
    spark: SparkSession,
    data_dir: str,
    choose: int = 3,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Find groups with high hit rates that the fixed feature order misses.

    Cases are grouped by every combination of ``choose`` features. A group is returned if its cases
    outside any risk profile meet the risk thresholds for size and hit rate. Groups may overlap.
    """
    cases = read_table(spark, data_dir, "applications")
    cells = materialize(
        aggregate_cells(cases, settings.features, count_outcomes(settings))
    ).frame
    nodes = roll_up(cells, settings.profile_depths, settings.min_group_size).select(
        "path",
        "depth",
        OutcomeCounts.named().profile_type(settings).alias("profile_type"),
    )
    risk_profiles = select_profiles(nodes, settings.min_depth).filter(
        col("profile_type") == RISK
    )
    cells_with_coverage = RuleBook.of_paths(risk_profiles, []).with_best(
        cells, "covered_by"
    )
    counts = cells_with_coverage.selectExpr(
        "path",
        "size",
        "if(covered_by IS NULL, size, 0) AS uncovered_rows",
        "if(covered_by IS NULL, hit_known, 0) AS hit_known",
        "if(covered_by IS NULL, hits, 0) AS hits",
    )
    hit_rate = try_divide("hits", "hit_known")
    return (
        sum_per_combination(counts, len(settings.features), choose)
        .filter(col("uncovered_rows") >= settings.min_group_size)
        .filter(hit_rate >= settings.risk_min_hit / 100)
        .select(
            transform("places", lambda i: name_at(settings.features, i)).alias(
                "feature_names"
            ),
            col("values").alias("feature_values"),
            "size",
            "uncovered_rows",
            hit_rate.alias("uncovered_hit_rate"),
        )
    )


def backtest_profiles(
    spark: SparkSession,
    data_dir: str,
    split: date = date(2023, 1, 1),
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Build profiles on the five years before ``split`` and evaluate them on the later cases.

    Train and test counts are aggregated per node in one pass, which avoids matching test cases to
    profiles. Test cases do not affect profile selection. The empty-path row holds unmatched cases.
    """
    is_train = in_years_before("submitted_at", split, HISTORY_YEARS)
    is_test = col("submitted_at") >= moment(split)
    cases = read_table(spark, data_dir, "applications").filter(is_train | is_test)
    test_count_exprs = count_outcomes(settings, "test_", is_test)
    groups = count_groups(
        cases, settings, [0, *settings.profile_depths], test_count_exprs
    )

    test_counts = OutcomeCounts.named("test_")
    train_counts = OutcomeCounts.named() - test_counts
    sweep = sweep_variants(
        groups, [train_counts.profile_type(settings)], settings.min_depth
    )
    count_exprs = {
        prefix + name: col(prefix + name)
        for prefix in ("", "test_")
        for name in COUNT_COLUMNS
    }
    return sweep.sum_over_all_cases(["path", "profile_type"], count_exprs).select(
        "path",
        "profile_type",
        train_counts.size.alias("train_rows"),
        train_counts.hit_rate.alias("train_hit_rate"),
        test_counts.size.alias("test_rows"),
        test_counts.hit_rate.alias("test_hit_rate"),
        test_counts.refusal_rate.alias("test_refusal_rate"),
    )


def cross_validate_profiles(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Evaluate profiles with k-fold cross-validation, grouped by applicant.

    Returns each fold's outcomes by the type assigned by profiles built on the other folds. Per-fold
    counts are aggregated for every node in one pass. A fold's training counts are the node totals
    minus its held-out counts, which avoids matching individual cases to profiles.
    """
    fold = pmod(coalesce("applicant_id", "application_id"), lit(folds))
    prefixes = [f"fold_{fold_index}_" for fold_index in range(folds)]
    fold_count_exprs = [
        count_expr
        for fold_index, prefix in enumerate(prefixes)
        for count_expr in count_outcomes(settings, prefix, fold == fold_index)
    ]
    cases = read_table(spark, data_dir, "applications")
    groups = count_groups(
        cases, settings, [0, *settings.profile_depths], fold_count_exprs
    )

    counts = OutcomeCounts.named()
    type_exprs = [
        (counts - OutcomeCounts.named(prefix)).profile_type(settings)
        for prefix in prefixes
    ]
    held_out = OutcomeCounts.picked(prefixes, "variant")
    return (
        sweep_variants(groups, type_exprs, settings.min_depth)
        .sum_over_all_cases(["variant", "profile_type"], held_out.counts())
        .filter("size > 0")
        .select(
            col("variant").alias("fold"),
            "profile_type",
            counts.size.alias("row_count"),
            "hits",
            counts.hit_rate.alias("hit_rate"),
            counts.refusal_rate.alias("refusal_rate"),
        )
    )
