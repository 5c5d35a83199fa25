"""Apply a change data capture (CDC) feed to a case table.

A change is either an ``upsert`` with the full new row or a ``delete``. The latest change per
application is applied, ordered by ``changed_at`` and then ``change_id``, so duplicates and
out-of-order delivery do not affect the result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, struct

from coppice.functions.times import moment
from coppice.operators.joins import anti_join


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep only the upserts and deletes in the change feed."""
    return changes.filter("change_type IN ('upsert', 'delete')")


def get_latest_changes(
    changes: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each application and ``by`` group.

    The result includes ``changed_at``, ``change_id``, ``deleted`` and ``columns``. Uses an
    aggregate instead of a window so that each task shuffles only one row per key.
    """
    value_columns = [name for name in columns if name != "application_id"]
    deleted = (col("change_type") == "delete").alias("deleted")
    change = struct("changed_at", "change_id", deleted, *value_columns)
    return (
        filter_valid_changes(changes)
        .groupBy("application_id", *by)
        .agg(F.max(change).alias("change"))
        .select("application_id", *by, "change.*")
    )


def merge_changes(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the deduplicated cases, adding ``change_id`` (null if unchanged)."""
    unchanged = anti_join(
        cases.distinct(), filter_valid_changes(changes), "application_id"
    )
    unchanged = unchanged.withColumn("change_id", lit(None).cast("bigint"))
    upserted = get_latest_changes(changes, cases.columns).filter("NOT deleted")
    return unchanged.unionByName(upserted.select(*unchanged.columns))


def build_cutoff_and_current_snapshots(
    cases: DataFrame, changes: DataFrame, columns: Sequence[str], cutoff: date
) -> DataFrame:
    """Return ``columns`` from both the snapshot before ``cutoff`` and the current snapshot.

    ``held_then`` and ``held_now`` flag which snapshots a row belongs to. An unchanged case is a
    single row with both flags set, so the large table is scanned only once.
    """
    changes = filter_valid_changes(changes)
    before_cutoff = col("changed_at") < moment(cutoff)
    changed_ids = changes.groupBy("application_id").agg(
        F.max(before_cutoff).alias("touched_early")
    )
    original = (
        cases.select("application_id", *columns)
        .distinct()
        .join(changed_ids, "application_id", "left")
        .selectExpr(
            *columns,
            "touched_early IS NOT TRUE AS held_then",
            "touched_early IS NULL AS held_now"
        )
    )

    def get_upserts(feed: DataFrame, at_cutoff: bool) -> DataFrame:
        rows = get_latest_changes(feed, columns).filter("NOT deleted").select(*columns)
        return rows.withColumns(
            {"held_then": lit(at_cutoff), "held_now": lit(not at_cutoff)}
        )

    cutoff_upserts = get_upserts(changes.filter(before_cutoff), at_cutoff=True)
    return original.unionByName(cutoff_upserts).unionByName(
        get_upserts(changes, at_cutoff=False)
    )


def summarize_changes_by_version(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize each ``version`` of the deduplicated ``changes``, starting from ``snapshot``.

    Returns the number of cases ``inserted``, ``deleted`` and ``replaced``, and the net change in
    ``hits``. Only cases that change in at least one version are tracked.
    """
    has_hit = expr("CAST(present AND hit IS TRUE AS int)")
    affected = snapshot.join(changes, "application_id", "left_semi")
    initial = affected.selectExpr(
        "application_id", "NULL AS version", "true AS present", "hit"
    )
    updates = changes.selectExpr(
        "application_id", "version", "NOT deleted AS present", "hit"
    )
    # An application has at most one row per version here.
    version_window = Window.partitionBy("application_id").orderBy("version")
    return (
        initial.unionByName(updates)
        .withColumn("was_present", lag("present", 1, False).over(version_window))
        .withColumn("hits", has_hit - lag(has_hit, 1, 0).over(version_window))
        .filter("version IS NOT NULL")
        .groupBy("version")
        .agg(
            F.sum("hits").alias("hits"),
            expr("count_if(present AND NOT was_present) AS inserted"),
            expr("count_if(was_present AND NOT present) AS deleted"),
            expr("count_if(was_present AND present) AS replaced"),
        )
    )
