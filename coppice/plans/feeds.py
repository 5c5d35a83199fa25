"""Data quality checks for the two case outcome feeds: decisions and hit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, when

from coppice.functions.times import SECONDS_PER_DAY, period_start, seconds_between
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.validation import DECISION_CHECKS, get_failed_checks
from coppice.plans.inputs import deduplicate_applications
from coppice.sources.tables import read_table


def audit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid decisions that would mislabel a case or leave it unlabelled.

    Returns one row per decision and failed check. ``fault`` is ``unknown_application``,
    ``unknown_outcome``, ``before_submission`` (decided before the application was submitted) or
    ``recorded_early`` (recorded before it was decided).
    """
    submissions = materialize(
        deduplicate_applications(
            read_table(spark, data_dir, "arrivals"), "submitted_at"
        )
    )
    decisions = lookup_join(
        read_table(spark, data_dir, "decisions"), submissions, ["application_id"]
    )
    failed_check = explode(get_failed_checks(DECISION_CHECKS)).alias("fault")
    return decisions.select("decision_id", failed_check, "application_id")


def hit_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume, completeness and reporting delay for each hit source.

    A source outage or delay lowers recent hit rates, which turns risk groups into chance groups.
    ``deliveries`` counts rows and ``reports`` counts distinct ids per month. Reports are
    deduplicated into ``incidents`` by source, applicant and event time. Each incident and its delay
    are attributed to the month of its first report. An incident with a null applicant or event
    time cannot be linked and is ``unusable``.
    """
    is_unusable = col("applicant_id").isNull() | col("occurred_at").isNull()
    reports = (
        read_table(spark, data_dir, "hit_reports")
        .groupBy("hit_id", "source", "applicant_id", "occurred_at", "reported_at")
        .agg(count("*").alias("deliveries"))
    )
    delay = seconds_between(col("occurred_at"), col("reported_at"))
    incident_key = (
        "source",
        "applicant_id",
        "occurred_at",
        when(is_unusable, col("hit_id")),
    )
    incidents = (
        reports.groupBy(*incident_key)
        .agg(F.min("reported_at").alias("reported_at"))
        .select(
            "source",
            "reported_at",
            is_unusable.alias("is_unusable"),
            delay.alias("delay"),
        )
    )
    monthly_stats = (
        reports.unionByName(incidents, allowMissingColumns=True)
        .groupBy("source", period_start("reported_at", "month").alias("month_start"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("deliveries").alias("reports"),
            count("is_unusable").alias("incidents"),
            count_if("is_unusable").alias("unusable"),
            (avg("delay").cast("double") / SECONDS_PER_DAY).alias("mean_delay_days"),
        )
    )
    sources = read_table(spark, data_dir, "hit_sources").selectExpr(
        "source", "true AS is_listed"
    )
    return lookup_join(monthly_stats, materialize(sources), ["source"]).fillna(
        False, "is_listed"
    )
