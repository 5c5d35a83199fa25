"""Streaming jobs that track application outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from coppice.defaults import HISTORY_DAYS, DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import OutcomeCounts, count_outcomes
from coppice.functions.paths import feature_path
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.linkage import filter_reports_by_source
from coppice.plans.inputs import deduplicate_applications
from coppice.settings import ProfileSettings
from coppice.sources.outputs import resolve_output_folder, bind_folder_to_settings
from coppice.sources.tables import read_backlog, read_table, stream_table
from coppice.streaming.deliveries import deduplicate_stream
from coppice.streaming.lanes import Side, salted_stream_join
from coppice.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_sink,
    run_sinks,
    upsert_sink,
)


def stream_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Incrementally update the outcome tree in ``streamed_tree_nodes`` as cases are loaded.

    Every group is counted in state from its first case, but is only written once it reaches the
    minimum group size. Its type may change as more cases arrive. The output matches ``tree_nodes``,
    excluding the root.
    """
    cases = stream_table(spark, data_dir, "applications", pace.files_per_batch)
    nodes = (
        cases.withColumn("path", feature_path(cases, settings.features))
        .withColumn("depth", explode(lit(list(settings.all_depths[1:]))))
        .groupBy(F.slice("path", 1, col("depth")).alias("path"))
        .agg(*count_outcomes(settings))
        .filter(col("size") >= settings.min_group_size)
        .withColumns(OutcomeCounts.named().summary(settings))
        .select("path", "size", "hit_rate", "refusal_rate", "profile_type")
    )
    folder = bind_folder_to_settings(
        resolve_output_folder(spark, output_dir) / "streamed_tree_nodes", settings
    )
    return run_sinks(spark, pace, upsert_sink(folder, nodes, ["path"]))


def stream_hits_after_approval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    base_lanes: int = 3,
) -> DataFrame:
    """Append hits that occur within five years after an applicant's approval to ``approval_hits``.

    This is a stream-stream join of decisions and hit reports. Each match is written once, as soon
    as both records have arrived, in either order. An approval counts even if it is later revised.
    Each applicant's state is distributed over at least ``base_lanes`` squared salted keys, fixed on
    the first run.
    """
    approvals = _approvals_join_side(spark, data_dir, pace)
    reports = _reports_join_side(spark, data_dir, pace)
    folder = resolve_output_folder(spark, output_dir) / "approval_hits"
    occurred_at = col("occurred_at")
    decided_at = col("decided_at")
    approval_hits = (
        salted_stream_join(
            approvals, reports, "applicant_id", folder / "_lanes", base_lanes
        )
        .filter(
            (occurred_at > decided_at)
            & (occurred_at <= decided_at + timedelta(HISTORY_DAYS))
        )
        .select(
            "decision_id",
            "hit_id",
            "application_id",
            "source",
            "decided_at",
            "occurred_at",
        )
    )
    return run_sinks(spark, pace, append_sink(folder, approval_hits))


def _approvals_join_side(spark: SparkSession, data_dir: str, pace: Pace) -> Side:
    """Build the join input of approval decisions, enriched with ``applicant_id``."""
    arrivals = read_table(spark, data_dir, "arrivals").filter(
        "applicant_id IS NOT NULL"
    )
    applicants = materialize(deduplicate_applications(arrivals, "applicant_id"))

    def filter_approvals(decisions: DataFrame) -> DataFrame:
        return decisions.filter("outcome = 'approved'").drop("outcome", "recorded_at")

    stream = filter_approvals(
        stream_table(spark, data_dir, "decisions", pace.files_per_batch)
    )
    backlog = filter_approvals(read_backlog(spark, data_dir, "decisions"))
    return Side(
        lookup_join(stream, applicants, ["application_id"], "inner", keys_like=backlog),
        "decision_id",
        lookup_join(backlog, applicants, ["application_id"], "inner"),
    )


def _reports_join_side(spark: SparkSession, data_dir: str, pace: Pace) -> Side:
    """Build the join input of deduplicated reports from the sources listed in ``hit_sources``."""
    stream = stream_table(spark, data_dir, "hit_reports", pace.files_per_batch)
    known_source_reports = filter_reports_by_source(
        stream, read_table(spark, data_dir, "hit_sources")
    )
    reports = known_source_reports.select(
        "hit_id", "applicant_id", "source", "occurred_at"
    ).dropna()
    backlog = read_backlog(spark, data_dir, "hit_reports")
    return Side(deduplicate_stream(reports, "hit_id"), "hit_id", backlog)
