"""Input DataFrames and loaders shared by several jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from coppice.defaults import (
    EXAMPLE_POINTS,
    EXAMPLE_TRACKS,
    FEATURES,
    HISTORY_YEARS,
    SOURCES,
)
from coppice.functions.paths import feature_path
from coppice.functions.times import in_years_before
from coppice.operators.frames import materialize
from coppice.operators.joins import anti_join
from coppice.operators.linkage import (
    filter_reports_by_source,
    label_outcomes,
    count_reports_as_of,
)
from coppice.operators.matching import RuleBook, assign_once
from coppice.operators.releases import get_active_profiles, assign_as_of
from coppice.operators.tree import aggregate_cells
from coppice.operators.weighing import ScoringConfig
from coppice.sources.profile_store import read_published_sets
from coppice.sources.tables import table_exists, read_table


def deduplicate_applications(
    applications: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per ``application_id``, with ``columns``.

    Rows with the same id are exact duplicates, so only the selected columns need to be shuffled,
    and each partition is deduplicated before the shuffle.
    """
    return applications.select("application_id", *columns).distinct()


def deduplicate_with_path(
    applications: DataFrame, features: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per ``application_id``, with ``columns`` and its feature ``path``."""
    path = feature_path(applications, features).alias("path")
    return deduplicate_applications(applications, *columns, *features).select(
        "application_id", *columns, path
    )


def deduplicate_with_profile(
    applications: DataFrame, rule_book: RuleBook, *columns: str
) -> DataFrame:
    """Return one row per ``application_id``, with ``columns`` and its matching profile."""
    return assign_once(applications, rule_book, FEATURES, ["application_id", *columns])


def load_active_rules(spark: SparkSession, data_dir: str) -> RuleBook:
    """Load the rules of the latest published profile set."""
    return RuleBook.of_published(
        get_active_profiles(read_published_sets(spark, data_dir)), FEATURES
    )


def assign_arrivals_at_submission(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return deduplicated arrivals with ``columns`` and their profile as of submission time."""
    arrivals = read_table(spark, data_dir, "arrivals")
    published = read_published_sets(spark, data_dir)
    return assign_as_of(
        arrivals, published, FEATURES, "submitted_at", ["application_id", *columns]
    )


def score_weights(spark: SparkSession, data_dir: str) -> ScoringConfig:
    """Load ``score_weights`` and ``track_limits``, or example values if the former is missing."""
    if not table_exists(spark, data_dir, "score_weights"):
        return ScoringConfig(EXAMPLE_POINTS, EXAMPLE_TRACKS)
    tables = (
        read_table(spark, data_dir, name) for name in ("score_weights", "track_limits")
    )
    return ScoringConfig(*(dict(table.collect()) for table in tables))


def count_applications_per_path(
    applications: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Count distinct applications, as ``size``, for each ``path`` built from ``columns``."""
    return aggregate_cells(deduplicate_applications(applications, *columns), columns)


def read_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hit reports that identify a person and have a source listed in ``hit_sources``."""
    reports = read_table(spark, data_dir, "hit_reports")
    return filter_reports_by_source(reports, read_table(spark, data_dir, "hit_sources"))


def with_source_matches(
    spark: SparkSession, data_dir: str, applications: DataFrame
) -> DataFrame:
    """Enrich deduplicated applications with the applicant's hit reports as of ``received_at``.

    Adds the number of distinct ``reports``, their ``sources``, ``last_reported_at``, and
    ``profile_decides``, which is true when there are no reports.
    """
    materialized = materialize(applications).frame
    lookup_keys = materialized.select("application_id", "applicant_id", "received_at")
    # Before aggregation, each application has one row per reporting source.
    report_summary = (
        count_reports_as_of(
            lookup_keys,
            "received_at",
            read_valid_reports(spark, data_dir),
            by=["source"],
        )
        .groupBy("application_id")
        .agg(
            F.sum("reports").alias("reports"),
            sort_array(collect_list("source")).alias("sources"),
            F.max("nearest").alias("last_reported_at"),
        )
    )
    return materialized.join(report_summary, "application_id", "left").selectExpr(
        *materialized.columns,
        "coalesce(reports, 0) AS reports",
        "coalesce(sources, array()) AS sources",
        "last_reported_at",
        "last_reported_at IS NULL AS profile_decides",
    )


def load_labelled_cases(
    spark: SparkSession, data_dir: str, window_end: date
) -> DataFrame:
    """Load deduplicated applications with outcomes for the five years before ``window_end``.

    Rows from the case table have ``origin`` set to ``history`` and keep their values. Decided
    arrivals missing from that table are marked ``new`` and labelled from decisions and hit reports.
    """
    in_window = in_years_before("submitted_at", window_end, HISTORY_YEARS)
    columns = ("submitted_at", *FEATURES, "hit", "refused", *SOURCES)
    applications = read_table(spark, data_dir, "applications")
    history = deduplicate_applications(applications.filter(in_window), *columns)

    arrivals = read_table(spark, data_dir, "arrivals").filter(in_window)
    labelled = label_outcomes(
        arrivals.select("application_id", "applicant_id", "submitted_at", *FEATURES),
        read_table(spark, data_dir, "decisions"),
        read_table(spark, data_dir, "hit_reports"),
        SOURCES,
    )
    new_cases = anti_join(labelled, applications, "application_id")
    return history.selectExpr(
        "application_id", "'history' AS origin", *columns
    ).unionByName(new_cases.selectExpr("application_id", "'new' AS origin", *columns))
