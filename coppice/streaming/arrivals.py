"""Streaming jobs that assign profiles to incoming applications.

They use the same matching logic as ``assign_profiles``. Each micro-batch uses the profile set that
is active when it runs, so a newly published set takes effect without a restart.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, to_date

from coppice.defaults import FEATURES
from coppice.functions.times import moment
from coppice.operators.intake import parse_messages
from coppice.operators.releases import get_release_profiles, list_release_times
from coppice.sources.folders import Folder
from coppice.sources.outputs import resolve_output_folder
from coppice.sources.profile_store import ProfileStore, read_published_sets
from coppice.sources.tables import read_table, stream_table
from coppice.streaming.deliveries import aggregate_deliveries_by_key
from coppice.streaming.live_rules import ActiveRuleCache
from coppice.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Sink,
    append_sink,
    await_available_input,
    run_sinks,
    started,
    upsert_sink,
)


def assign_profiles_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Assign a profile from the active set to each incoming application, exactly once.

    Applications are written to ``streamed_assignments`` with the creation time of the profile set
    used. Duplicate deliveries, newer sets and restarts never duplicate or modify a row, and late
    data is never dropped.
    """
    arrivals = stream_table(spark, data_dir, "arrivals", pace.files_per_batch)
    folder = resolve_output_folder(spark, output_dir) / "streamed_assignments"
    sink = _first_assignment_sink(
        arrivals, "submitted_at", _create_rule_cache(spark, data_dir), folder
    )
    return run_sinks(spark, pace, sink).drop("set_created_at")


def stream_across_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay historical arrivals and releases chronologically through one assignment stream.

    Profile sets are added to an empty store one at a time, each after all applications received
    before its creation have been assigned. The query is the same as in ``assign_profiles_stream``
    and is not restarted between releases, so ``replayed_assignments`` holds each application's
    assignment as of its receipt. An interrupted replay resumes from the sets and input files
    already written.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = ProfileStore(folder / "replayed_sets")
    input_folder = folder / "replayed_arrivals"
    published = read_published_sets(spark, data_dir)
    arrivals = read_table(spark, data_dir, "arrivals")
    arrivals = arrivals.select("application_id", "received_at", *FEATURES)
    input_stream = spark.readStream.schema(arrivals.schema).parquet(
        f"{input_folder.create()}/period-*"
    )
    table = folder / "replayed_assignments"
    sink = _first_assignment_sink(
        input_stream, "received_at", ActiveRuleCache(store.read), table
    )

    release_times = list_release_times(published)
    received_at = col("received_at")
    with started(spark, Pace(interval="0 seconds"), sink) as (query,):
        for index, (start, end) in enumerate(
            zip([None, *release_times], [*release_times, None])
        ):
            name = f"period-{index}"
            if start and not store.has(name):
                store.add(name, get_release_profiles(published, start))
            if not (input_folder / name).exists():
                received = (
                    arrivals.filter(received_at >= moment(start)) if start else arrivals
                )
                input_folder.publish(
                    name,
                    received.filter(received_at < moment(end)) if end else received,
                )
            await_available_input(query)
    columns = (
        "application_id",
        "received_at",
        "set_created_at",
        "profile_id",
        "profile_type",
    )
    return sink.read().select(*columns)


def stream_daily_type_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    late_after_days: int = 7,
) -> DataFrame:
    """Maintain running application counts by submission date and profile type.

    An application received more than ``late_after_days`` after submission still counts toward its
    submission date in ``daily_type_counts``, but as ``late`` rather than ``on_time``.
    """
    deadline = col("submitted_at") + timedelta(days=late_after_days)
    arrivals = stream_table(spark, data_dir, "arrivals", pace.files_per_batch).select(
        "application_id",
        to_date("submitted_at").alias("submit_date"),
        (col("received_at") > deadline).alias("is_late"),
        *FEATURES,
    )
    rules = _create_rule_cache(spark, data_dir)
    key_columns = ["submit_date", "profile_type"]

    def count_new_applications(batch_df: DataFrame) -> DataFrame:
        counts = expr("count_if(NOT is_late) AS on_time"), expr(
            "count_if(is_late) AS late"
        )
        return (
            rules.assign(batch_df.filter("is_first")).groupBy(*key_columns).agg(*counts)
        )

    folder = resolve_output_folder(spark, output_dir) / "daily_type_counts"
    deliveries = aggregate_deliveries_by_key(arrivals, "application_id")
    return run_sinks(
        spark,
        pace,
        upsert_sink(
            folder, deliveries, key_columns, count_new_applications, additive=True
        ),
    )


def stream_application_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each application's profile and latest decision into ``application_status``.

    ``status`` is ``open`` if there is no decision, and otherwise the outcome of the latest one by
    ``decided_at``, regardless of when it was recorded. Arrivals and decisions feed one fixed-size
    aggregate per application, so they can arrive in either order. The profile type comes from the
    set that was active when the application's last delivery or decision was processed; the table
    also records that set's creation time.
    """
    arrivals = stream_table(spark, data_dir, "arrivals", pace.files_per_batch).select(
        "application_id", struct(*FEATURES).alias("features")
    )
    decisions = stream_table(spark, data_dir, "decisions", pace.files_per_batch).select(
        "application_id",
        struct("decided_at", "decision_id", "outcome").alias("decision"),
    )
    status = (
        arrivals.unionByName(decisions, allowMissingColumns=True)
        .groupBy("application_id")
        .agg(
            F.max("features").alias("features"),
            count("decision").alias("decision_count"),
            F.max("decision").alias("latest"),
        )
        .filter("features IS NOT NULL")
        .selectExpr(
            "application_id",
            "features.*",
            "if(latest IS NULL, 'open', coalesce(latest.outcome, 'unknown')) AS status",
            "decision_count",
            "latest.decision_id",
            "latest.decided_at",
        )
    )
    folder = resolve_output_folder(spark, output_dir) / "application_status"
    sink = upsert_sink(
        folder, status, ["application_id"], _create_rule_cache(spark, data_dir).assign
    )
    return run_sinks(spark, pace, sink).select(
        "application_id",
        "profile_type",
        "status",
        "decision_count",
        "decision_id",
        "decided_at",
    )


def stream_intake_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Parse raw queue messages and upsert their profile assignments into ``intake_assignments``.

    Messages are parsed as in ``ingest_intake_messages``. If an application is resent, its latest
    valid message determines the profile, regardless of processing order. Malformed messages go to
    the dead-letter table ``unreadable_messages`` with the failure reason.
    """
    raw = stream_table(spark, data_dir, "intake_messages", pace.files_per_batch)
    messages = parse_messages(raw)
    malformed = messages.filter("problem IS NOT NULL").selectExpr(
        *raw.columns, "problem AS reason"
    )
    applications = (
        messages.filter("problem IS NULL")
        .groupBy("application_id")
        .agg(
            count("*").alias("messages"),
            F.max(struct("received_at", "message_id", *FEATURES)).alias("newest"),
        )
        .select("application_id", "newest.*", "messages")
        .drop("received_at")
    )
    folder = resolve_output_folder(spark, output_dir)
    rules = _create_rule_cache(spark, data_dir)
    return run_sinks(
        spark,
        pace,
        upsert_sink(
            folder / "intake_assignments",
            applications,
            ["application_id"],
            rules.assign,
        ),
        append_sink(folder / "unreadable_messages", malformed),
    ).drop("set_created_at")


def _create_rule_cache(spark: SparkSession, data_dir: str) -> ActiveRuleCache:
    return ActiveRuleCache(lambda: read_published_sets(spark, data_dir))


def _first_assignment_sink(
    arrivals: DataFrame, time_column: str, rules: ActiveRuleCache, folder: Folder
) -> Sink:
    """Create a sink that writes an application's timestamp and profile on first delivery only."""

    def assign_new_applications(batch_df: DataFrame) -> DataFrame:
        return rules.assign(batch_df.filter("is_first").drop("is_first"))

    projected = arrivals.select("application_id", time_column, *FEATURES)
    deliveries = aggregate_deliveries_by_key(projected, "application_id")
    return upsert_sink(folder, deliveries, ["application_id"], assign_new_applications)
