"""Reports on published profile sets and the changes between releases.

A set consists of all profiles with the same ``created_at``. The latest set is the active one.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from coppice.defaults import FEATURES, DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import COUNT_COLUMNS, OutcomeCounts, count_outcomes
from coppice.functions.paths import values_at
from coppice.functions.times import moment
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.matching import RuleBook, join_profile_metrics, with_rule_key
from coppice.operators.pruning import find_profiles
from coppice.operators.releases import (
    get_active_profiles,
    compare_consecutive_releases,
    get_latest_release_time,
    build_release_calendar,
    get_rules_per_release,
)
from coppice.operators.tree import aggregate_cells
from coppice.plans.inputs import load_active_rules, count_applications_per_path
from coppice.settings import CHANCE, INBETWEEN, RISK, ProfileSettings
from coppice.sources.profile_store import read_published_sets
from coppice.sources.tables import read_table


def profile_sets_by_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each profile set as a run of its parameters, with totals and active status.

    Sets with the same ``parameter_set`` differ only in their input data, so they are comparable.
    ``is_latest`` marks the latest run per parameter set and ``is_active`` the latest run overall.
    """
    published = read_published_sets(spark, data_dir)
    weight = when((col("size") > 0) & col("hit_percentage").isNotNull(), col("size"))
    totals = published.groupBy("parameter_set", "created_at").agg(
        count("*").alias("profiles"),
        count_if(col("profile_type") == CHANCE).alias("chance_profiles"),
        count_if(col("profile_type") == RISK).alias("risk_profiles"),
        zeroifnull(F.sum("size")).alias("cases"),
        (F.sum(weight * col("hit_percentage")) / F.sum(weight)).alias("hit_rate"),
        F.max("dataset_version").alias("dataset_version"),
    )
    run_window = Window.partitionBy("parameter_set").orderBy("created_at")
    return totals.select(
        "parameter_set",
        "created_at",
        row_number().over(run_window).alias("run_number"),
        lead("created_at").over(run_window).isNull().alias("is_latest"),
        (col("created_at") == moment(get_latest_release_time(published))).alias(
            "is_active"
        ),
        *totals.columns[2:],
    )


def profile_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules that were added, removed, kept or reclassified in each release.

    Every set except the first is compared with the previous one. Rules are equal if they have the
    same conditions, regardless of order. A removed rule is listed under its old ``profile_id``.
    """
    rules = get_rules_per_release(read_published_sets(spark, data_dir))
    states = rules.withColumn("state", struct("profile_id", "profile_type", "size"))
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old["profile_type"] != new["profile_type"], "retyped")
        .otherwise("kept")
    )
    return compare_consecutive_releases(states, ["rule"]).select(
        "created_at",
        coalesce(new["profile_id"], old["profile_id"]).alias("profile_id"),
        change_kind.alias("change_kind"),
        old["profile_type"].alias("old_type"),
        new["profile_type"].alias("new_type"),
        old["size"].alias("old_size"),
        new["size"].alias("new_size"),
    )


def profile_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous validity intervals (SCD Type 2) for each rule and profile type.

    An interval ends when a release drops the rule or changes its type. ``valid_to`` is null for
    a rule that is still active.
    """
    rules = get_rules_per_release(read_published_sets(spark, data_dir))
    rule_window = Window.partitionBy("rule", "profile_type").orderBy("created_at")
    # Gaps and islands: the number of releases a rule has missed is constant within an interval.
    return (
        rules.withColumn(
            "missed", col("release_number") - row_number().over(rule_window)
        )
        .groupBy("rule", "profile_type", "missed")
        .agg(
            min_by("profile_id", "created_at").alias("first_profile_id"),
            F.min("created_at").alias("valid_from"),
            max_by("next_created_at", "created_at").alias("valid_to"),
            count("*").cast("int").alias("set_count"),
        )
        .select(
            "first_profile_id", "profile_type", "valid_from", "valid_to", "set_count"
        )
    )


def profile_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of profiles in the same set that match the same incoming application.

    Generated profiles are mutually exclusive, so any overlap indicates a manually added rule.
    Duplicate rules also form a pair. ``cases`` counts the applications that match both profiles.
    """
    published = read_published_sets(spark, data_dir)
    rule_book = RuleBook.of_published(published, FEATURES, by=["created_at"])
    cells = count_applications_per_path(read_table(spark, data_dir, "arrivals"))
    # A case matches at most one distinct rule per rule shape, so its rule list is short. Pairs are
    # generated once per distinct list, and duplicate rules are only joined back in at the end.
    rule_lists = (
        rule_book.across_sets()
        .all_matches(cells)
        .groupBy("path", "size", "created_at")
        .agg(sort_array(collect_list("rule.profile_id")).alias("rules"))
        .groupBy("created_at", "rules")
        .agg(F.sum("size").alias("cases"))
    )
    pairs = (
        rule_lists.selectExpr("*", "posexplode(rules) AS (place, one_rule)")
        .selectExpr("*", "explode(slice(rules, place + 1, size(rules))) AS other_rule")
        .groupBy("created_at", "one_rule", "other_rule")
        .agg(F.sum("cases").alias("cases"))
    )
    profile_rules = lookup_join(
        with_rule_key(published, FEATURES), rule_book.rules, ["created_at", "rule_key"]
    )
    profile_lookup = materialize(
        profile_rules.select("rule.profile_id", struct("profile_id", "profile_type"))
    )
    for side in ("one", "other"):
        pairs = lookup_join(
            pairs,
            profile_lookup.renamed(f"{side}_rule", side),
            [f"{side}_rule"],
            "inner",
        )
    return pairs.filter(
        "one_rule != other_rule OR one.profile_id < other.profile_id"
    ).selectExpr(
        "least(one.profile_id, other.profile_id) AS low_id",
        "greatest(one.profile_id, other.profile_id) AS high_id",
        "created_at",
        "cases",
        "one.profile_type != other.profile_type AS types_differ",
    )


def profile_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming applications matched by and assigned to each active profile.

    A profile with no ``matched_cases`` is unused. One with fewer ``assigned_cases`` than matches
    is shadowed by a longer rule, or by a duplicate rule with a lower id.
    """
    active = get_active_profiles(read_published_sets(spark, data_dir))
    rule_book = RuleBook.of_published(active, FEATURES)
    cells = count_applications_per_path(read_table(spark, data_dir, "arrivals"))
    # Each window partition holds one cell's matches, at most one per rule shape.
    is_best_match = col("rule") == F.min("rule").over(Window.partitionBy("path"))
    rule_metrics = (
        rule_book.all_matches(cells)
        .withColumn("won", when(is_best_match, col("size")))
        .groupBy("rule_key", col("rule.profile_id").alias("first_copy"))
        .agg(F.sum("size").alias("matched"), F.sum("won").alias("won"))
    )
    return join_profile_metrics(active, FEATURES, rule_metrics).selectExpr(
        "profile_id",
        "profile_type",
        "zeroifnull(figures.matched) AS matched_cases",
        "if(figures.first_copy = profile_id, zeroifnull(figures.won), 0) AS assigned_cases",
    )


def assignment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count application transitions between chance, risk and no profile for each release.

    All arrivals are matched against every set, regardless of arrival time, to isolate rule changes.
    Returns ``cases`` and their share per release, ``old_type`` and ``new_type``.
    """
    published = read_published_sets(spark, data_dir)
    calendar = build_release_calendar(published)
    arrivals = read_table(spark, data_dir, "arrivals")
    cells = materialize(count_applications_per_path(arrivals), cases=F.sum("size"))
    total = lit(cells.totals["cases"] or 0)

    rule_book = RuleBook.of_published(published, FEATURES, by=["created_at"])
    matches = (
        rule_book.across_sets()
        .all_matches(cells.frame)
        .withColumnRenamed("rule", "state")
    )
    matched_transitions = (
        compare_consecutive_releases(
            lookup_join(matches, calendar, ["created_at"], "inner"), ["path", "size"]
        )
        .groupBy(
            "created_at",
            expr("old.profile_type AS old"),
            expr("new.profile_type AS new"),
        )
        .agg(F.sum("size").alias("cases"))
    )
    # Only matches are tracked across releases. Start with all applications counted as unmatched
    # in both sets, then subtract each transition from that baseline.
    baseline = calendar.frame.filter("release_number > 1").select(
        "created_at", total.alias("cases")
    )
    deltas_expr = (
        "stack(2, old, new, cases, NULL, NULL, -cases) AS (old_type, new_type, cases)"
    )
    return (
        matched_transitions.selectExpr("created_at", deltas_expr)
        .unionByName(baseline, allowMissingColumns=True)
        .fillna(INBETWEEN)
        .groupBy("created_at", "old_type", "new_type")
        .agg(F.sum("cases").alias("cases"))
        .filter("cases > 0")
        .withColumn("case_share", try_divide("cases", total))
    )


def candidate_set_impact(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Dry-run a build before publishing it and count the arrivals that it would reclassify.

    Returns ``cases`` per ``active_type`` (from the active set) and ``candidate_type`` (from
    profiles built on the case table with ``settings``). Nothing is stored.
    """
    cases = read_table(spark, data_dir, "applications")
    profiles = find_profiles(cases, settings.without_sources())
    columns = list(dict.fromkeys((*FEATURES, *settings.features)))
    cells = count_applications_per_path(
        read_table(spark, data_dir, "arrivals"), columns
    )
    candidate_path = values_at([columns.index(name) for name in settings.features])
    classified = load_active_rules(spark, data_dir).with_type(cells, "active_type")
    return (
        RuleBook.of_paths(profiles, ["profile_type"])
        .with_type(classified.withColumn("path", candidate_path), "candidate_type")
        .groupBy("active_type", "candidate_type")
        .agg(F.sum("size").alias("cases"))
    )


def recheck_active_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Re-evaluate active profiles on the current case table to find those that are no longer valid.

    Each profile is evaluated on all matching cases, even where another profile takes precedence.
    ``type_now`` is ``too_small`` if the case count is below the minimum group size.
    """
    active = get_active_profiles(read_published_sets(spark, data_dir))
    cases = read_table(spark, data_dir, "applications")
    rule_metrics = (
        RuleBook.of_published(active, settings.features)
        .all_matches(
            aggregate_cells(cases, settings.features, count_outcomes(settings))
        )
        .groupBy("rule_key")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
    return (
        join_profile_metrics(active, settings.features, rule_metrics)
        .selectExpr("profile_id", "profile_type AS published_type", "figures.*")
        .fillna(0, list(COUNT_COLUMNS))
        .withColumns(OutcomeCounts.named().summary(settings))
        .withColumn("type_now", coalesce("profile_type", lit("too_small")))
        .select(
            "profile_id",
            "published_type",
            "size",
            "hit_rate",
            "refusal_rate",
            "type_now",
        )
        .withColumn("still_holds", col("type_now") == col("published_type"))
    )
