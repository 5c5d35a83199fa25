"""Reports on application outcomes over time."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    to_json,
    try_divide,
    when,
)

from coppice.defaults import HISTORY_DAYS, DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import COUNT_COLUMNS, OutcomeCounts, single_case_counts
from coppice.functions.paths import feature_path
from coppice.functions.times import (
    SECONDS_PER_DAY,
    moment,
    period_start,
    seconds_between,
    whole_seconds_between,
)
from coppice.operators.frames import literal_rows, materialize
from coppice.operators.joins import lookup_join
from coppice.operators.linkage import (
    get_approved_applications,
    count_reports_after,
    get_decided_applications,
)
from coppice.operators.logistic import fit_logistic
from coppice.operators.running import with_trailing_sums
from coppice.operators.timelines import build_life_table
from coppice.operators.weighing import score_matches
from coppice.plans.inputs import (
    assign_arrivals_at_submission,
    read_valid_reports,
    deduplicate_applications,
    score_weights,
    with_source_matches,
)
from coppice.settings import CHANCE, RISK, ProfileSettings
from coppice.sources.tables import read_table


def hits_after_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicant's post-approval incidents per approved application and source.

    Reports are keyed by applicant, so one report may match several applications. Approval status
    comes from the latest decision. Only application-source pairs with a hit are returned.
    """
    arrivals = deduplicate_applications(
        read_table(spark, data_dir, "arrivals"), "applicant_id"
    )
    approvals = materialize(
        get_approved_applications(arrivals, read_table(spark, data_dir, "decisions"))
    ).frame
    hits = count_reports_after(
        approvals, "approved_at", read_valid_reports(spark, data_dir), by=["source"]
    )
    return hits.selectExpr(
        "application_id",
        "source",
        "approved_at",
        "reports AS hits",
        "nearest AS first_hit_at",
        "datediff(to_date(nearest), to_date(approved_at)) AS days_to_first",
    )


def realised_outcomes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refusals, post-approval hits and handling time by assigned profile type.

    Each application's type comes from the profile set in effect at submission. Returns one row per
    submission quarter and type. Rates and ``mean_days`` are computed over ``decided``
    applications, i.e. those whose final outcome is approved or refused.
    """
    assigned = assign_arrivals_at_submission(
        spark, data_dir, "applicant_id", "submitted_at"
    )
    return _aggregate_quarterly_outcomes(spark, data_dir, assigned, ["profile_type"])


def realised_outcomes_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refusals, post-approval hits and handling time by track, to calibrate weights.

    Reports the same metrics as ``realised_outcomes_by_type`` and also uses the profile set in
    effect at submission. ``profile_decides`` separates tracks determined by the profile alone
    from those influenced by a source match.
    """
    scored = score_matches(
        _enrich_arrivals_at_intake(spark, data_dir), score_weights(spark, data_dir)
    )
    return _aggregate_quarterly_outcomes(
        spark, data_dir, scored, ["track", "profile_decides"]
    )


def fit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly each source match and profile type predicts a refusal or later hit.

    The estimates inform the points in ``score_weights``. Fits a logistic regression with a small L2
    penalty to the decided applications, using only information available at intake. Returns, per
    ``factor``, the number of ``cases`` that have it, how many were ``adverse``, and its odds ratio
    as ``odds_factor``. Logs whether the fit converged.
    """
    source_names = sorted(
        row.source for row in read_table(spark, data_dir, "hit_sources").collect()
    )
    factors = {
        ("base", "all"): lit(True),
        **{("profile", name): col("profile_type") == name for name in (CHANCE, RISK)},
        **{("source", name): array_contains("sources", name) for name in source_names},
    }
    pattern_counts = materialize(
        _with_outcomes(spark, data_dir, _enrich_arrivals_at_intake(spark, data_dir))
        .filter("decided_at IS NOT NULL")
        .groupBy(array(*factors.values()).cast("array<int>").alias("inputs"))
        .agg(
            expr("count(*) AS cases"), expr("count_if(refused OR has_hit) AS positive")
        )
    ).frame
    coefficients = fit_logistic(pattern_counts, len(factors))
    rows = (
        {
            "number": index,
            "kind": kind,
            "factor": factor,
            "odds_factor": math.exp(coefficient),
        }
        for index, ((kind, factor), coefficient) in enumerate(
            zip(factors, coefficients)
        )
    )
    factor_counts = (
        pattern_counts.selectExpr(
            "cases", "positive AS adverse", "posexplode(inputs) AS (number, has)"
        )
        .filter("has = 1")
        .groupBy("number")
        .agg(F.sum("cases").alias("cases"), F.sum("adverse").alias("adverse"))
    )
    return (
        literal_rows(
            spark, rows, "number int, kind string, factor string, odds_factor double"
        )
        .join(factor_counts, "number", "left")
        .select("kind", "factor", "cases", "adverse", "odds_factor")
        .fillna(0)
    )


def hit_maturity_curve(
    spark: SparkSession,
    data_dir: str,
    observed_until: date = date(2026, 1, 1),
    period_days: int = 30,
) -> DataFrame:
    """Estimate the cumulative post-approval hit rate per purpose, accounting for right censoring.

    Shows how much the hit rates of recent cases understate their eventual values. Each approved
    application is observed until its first hit or censored at ``observed_until``. Returns, per
    period, the applications still ``at_risk``, their ``first_hits`` and ``cumulative_hit_rate``.
    """
    cutoff = moment(observed_until)
    arrivals = deduplicate_applications(
        read_table(spark, data_dir, "arrivals"), "applicant_id", "purpose"
    )
    approvals = get_approved_applications(
        arrivals, read_table(spark, data_dir, "decisions")
    )
    approvals = materialize(approvals.filter(col("approved_at") < cutoff)).frame
    reports = read_valid_reports(spark, data_dir).filter(col("occurred_at") < cutoff)
    hits = count_reports_after(approvals.drop("purpose"), "approved_at", reports)

    observed_seconds = whole_seconds_between(
        col("approved_at"), coalesce("nearest", cutoff)
    )
    observations = (
        approvals.join(
            hits.select("application_id", "nearest"), "application_id", "left"
        )
        .withColumn(
            "last_period",
            floor(observed_seconds / (period_days * SECONDS_PER_DAY)).cast("int"),
        )
        .withColumn("ends_in_hit", col("nearest").isNotNull())
    )
    return build_life_table(observations, ["purpose"])


def prior_five_year_rates(
    spark: SparkSession,
    data_dir: str,
    depth: int = 3,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Compute trailing five-year outcome rates for each application's peer group and agency.

    A peer group shares the first ``depth`` features. The window includes only cases submitted
    strictly earlier, so the rates can be used as model features without look-ahead bias. Peer
    groups that meet the minimum size are classified by the same rules as tree nodes.
    """
    peer_features = settings.features[:depth]
    outcome_cols = (settings.hit_column, settings.refusal_column)
    dated_cases = read_table(spark, data_dir, "applications").filter(
        "submitted_at IS NOT NULL"
    )
    cases = deduplicate_applications(
        dated_cases, "submitted_at", "agency_id", *peer_features, *outcome_cols
    )
    has_agency = col("agency_id").isNotNull()
    agency_counts = {
        f"agency_{name}": when(has_agency, col(name)).otherwise(0)
        for name in ("size", "hit_known", "hits")
    }
    counts = (
        cases.withColumns(single_case_counts(settings))
        .withColumn("similar", to_json(feature_path(cases, peer_features)))
        .select(
            "application_id", "submitted_at", "agency_id", "similar", *COUNT_COLUMNS
        )
        .withColumns(agency_counts)
    )
    # Carry the agency sums through the second sort to avoid joining the two results.
    for group_key, count_cols in (
        ("agency_id", [*agency_counts]),
        ("similar", COUNT_COLUMNS),
    ):
        counts = with_trailing_sums(
            counts,
            [group_key],
            "submitted_at",
            "application_id",
            HISTORY_DAYS,
            count_cols,
        )
        counts = counts.drop(group_key)
    # An id has multiple rows only if its duplicates conflict, in which case their counts are summed.
    row_count, id_count = counts.agg(
        count("*"), count_distinct("application_id")
    ).first()
    if row_count > id_count:
        sum_exprs = (
            F.sum(name).alias(name) for name in (*COUNT_COLUMNS, *agency_counts)
        )
        counts = counts.groupBy("application_id").agg(*sum_exprs)
    summary = OutcomeCounts.named().summary(settings)
    agency_hit_rate = OutcomeCounts.named("agency_").hit_rate.alias("agency_hit_rate")
    return counts.withColumns(summary).select(
        "application_id", "size", *summary, "agency_size", agency_hit_rate
    )


def _enrich_arrivals_at_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival with its profile type as of submission and its source matches."""
    columns = ("applicant_id", "submitted_at", "received_at")
    assigned = assign_arrivals_at_submission(spark, data_dir, *columns)
    classified_arrivals = assigned.select("application_id", *columns, "profile_type")
    return with_source_matches(spark, data_dir, classified_arrivals)


def _with_outcomes(
    spark: SparkSession, data_dir: str, applications: DataFrame
) -> DataFrame:
    """Add ``decided_at``, ``refused`` and ``has_hit`` to ``applications``, one row per arrival."""
    latest_incidents = materialize(
        read_valid_reports(spark, data_dir)
        .groupBy("applicant_id")
        .agg(F.max("occurred_at").alias("last_incident"))
    )
    arrivals = read_table(spark, data_dir, "arrivals")
    decisions = get_decided_applications(read_table(spark, data_dir, "decisions"))
    enriched = applications.join(decisions, "application_id", "left")
    enriched = lookup_join(
        enriched, latest_incidents, ["applicant_id"], keys_like=arrivals
    )
    return enriched.withColumn(
        "has_hit", expr("NOT refused AND last_incident > decided_at")
    )


def _aggregate_quarterly_outcomes(
    spark: SparkSession, data_dir: str, applications: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate outcomes of ``applications`` (one row per arrival) per quarter and ``by``."""
    handling_seconds = seconds_between(col("submitted_at"), col("decided_at"))
    totals = (
        _with_outcomes(spark, data_dir, applications)
        .groupBy(period_start("submitted_at", "quarter").alias("quarter_start"), *by)
        .agg(
            count("*").alias("cases"),
            count("decided_at").alias("decided"),
            count_if("refused").alias("refused"),
            count_if("has_hit").alias("with_hit"),
            (F.sum(handling_seconds).cast("double") / SECONDS_PER_DAY).alias("days"),
        )
    )
    numerators = {
        "refusal_rate": "refused",
        "hit_rate": "with_hit",
        "mean_days": "days",
    }
    mean_exprs = {
        name: try_divide(total, "decided") for name, total in numerators.items()
    }
    return totals.withColumns(mean_exprs).drop("days")
