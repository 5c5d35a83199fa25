"""Jobs that apply corrections to the case table and its derived outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from coppice.defaults import FEATURES, DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import OutcomeCounts, count_outcomes
from coppice.operators.case_history import CaseHistory
from coppice.operators.changes import merge_changes, build_cutoff_and_current_snapshots
from coppice.operators.incremental import GroupStatistics
from coppice.operators.sweep import sweep_variants
from coppice.operators.tree import count_groups
from coppice.settings import ProfileSettings
from coppice.sources.dataset_version import dataset_version
from coppice.sources.outputs import resolve_output_folder, bind_folder_to_settings, save
from coppice.sources.tables import read_table


def merge_application_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections, late-arriving cases and deletes into a new version of the case table.

    The latest change per application takes precedence: an upsert replaces or inserts the whole row,
    and a delete removes it. All columns are written to ``merged_applications``, with the applied
    ``change_id``. Readers see the old version until the new one is complete, and the merge is
    idempotent.
    """
    applications = read_table(spark, data_dir, "applications")
    merged = merge_changes(
        applications, read_table(spark, data_dir, "application_changes")
    )
    saved = save(
        resolve_output_folder(spark, output_dir) / "merged_applications", merged
    )
    return saved.select(
        "application_id", "submitted_at", *FEATURES, "hit", "refused", "change_id"
    )


def commit_dataset_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Commit each month's corrections as the next version of the case table.

    ``versioned_applications`` retains every version, so a profile set can reference the one it was
    built from. Pass ``before`` to exclude that date's month and later months while they are still
    incomplete. Committed versions are immutable: a late-arriving correction goes into the next
    version, unless a newer correction supersedes it. A restart resumes after the last complete
    version.

    Returns ``version_history``: the ``cases`` and ``hits`` in each version, and how many cases it
    ``inserted``, ``deleted`` and ``replaced``.
    """
    history = CaseHistory(resolve_output_folder(spark, output_dir))
    base_version = dataset_version(spark, data_dir, "applications") or 0
    history.start_from(read_table(spark, data_dir, "applications"), base_version)
    return history.commit_months(
        read_table(spark, data_dir, "application_changes"), before
    )


def profiles_at_earlier_version(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 10, 1),
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Reconstruct the profiles as they were before ``cutoff``, alongside their current type.

    Audits need a profile's metrics as of the time it was used. ``type_now`` shows which profiles
    later corrections reclassified; it is null if no profile with that path exists any more.
    """
    cases = build_cutoff_and_current_snapshots(
        read_table(spark, data_dir, "applications"),
        read_table(spark, data_dir, "application_changes"),
        [*settings.features, settings.hit_column, settings.refusal_column],
        cutoff,
    )
    count_exprs = [
        *count_outcomes(settings, "then_", col("held_then")),
        *count_outcomes(settings, "now_", col("held_now")),
    ]
    groups = count_groups(cases, settings, settings.profile_depths, count_exprs)

    cutoff_counts = OutcomeCounts.named("then_")
    current_counts = OutcomeCounts.named("now_")
    type_exprs = [
        cutoff_counts.profile_type(settings),
        current_counts.profile_type(settings),
    ]
    return (
        sweep_variants(groups, type_exprs, settings.min_depth)
        .profiles.groupBy(
            "path",
            cutoff_counts.size.alias("size"),
            cutoff_counts.hit_rate.alias("hit_rate"),
            cutoff_counts.refusal_rate.alias("refusal_rate"),
        )
        .agg(
            expr("max(profile_type) FILTER (WHERE variant = 0) AS profile_type"),
            expr("max(profile_type) FILTER (WHERE variant = 1) AS type_now"),
        )
        .filter("profile_type IS NOT NULL")
        .select("path", "profile_type", "size", "hit_rate", "refusal_rate", "type_now")
    )


def refresh_tree_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Incrementally apply corrections to the stored ``group_statistics`` and return the nodes.

    The first run aggregates the full case table. Later runs merge only the deltas from new
    corrections, and the result matches a full rebuild regardless of batching. Groups that were
    nodes before any correction but are now below the minimum size are returned with a null type.
    """
    folder = bind_folder_to_settings(
        resolve_output_folder(spark, output_dir) / "group_statistics", settings
    )
    statistics = GroupStatistics(folder, settings)
    statistics.start_from(read_table(spark, data_dir, "applications"))
    statistics.apply(read_table(spark, data_dir, "application_changes"))
    return (
        statistics.read()
        .filter(
            f"size >= {settings.min_group_size} OR size_before >= {settings.min_group_size}"
        )
        .withColumns(OutcomeCounts.named().summary(settings))
        .select(
            "path", "size_before", "size", "hit_rate", "refusal_rate", "profile_type"
        )
    )
