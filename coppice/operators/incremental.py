"""Group statistics updated incrementally from a change feed, without a full recompute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from coppice.functions.outcomes import COUNT_COLUMNS, count_outcomes
from coppice.operators.changes import get_latest_changes
from coppice.operators.frames import materialize
from coppice.operators.tree import aggregate_cells, roll_up
from coppice.settings import ProfileSettings
from coppice.sources.folders import Folder
from coppice.sources.outputs import VersionedTable

_CHANGE_STAMP_TYPE = "struct<changed_at:timestamp_ntz,change_id:bigint>"


class GroupStatistics:
    """Outcome counts for every group, regardless of size, stored in two tables.

    ``ledger`` records each case's current contribution and the change that produced it. It is used
    to retract that contribution when the case changes again, and to detect stale or already
    applied changes. ``groups`` holds the counts as of a ledger version. The ledger is written
    first, so ``groups`` can catch up after a failure between the two writes.
    """

    def __init__(self, folder: Folder, settings: ProfileSettings) -> None:
        self.settings = settings
        self.ledger = VersionedTable(folder / "ledger", key=["application_id"])
        self.groups = VersionedTable(folder / "groups", key=["path"])
        self._columns = [
            *settings.features,
            settings.hit_column,
            settings.refusal_column,
        ]

    def start_from(self, cases: DataFrame) -> None:
        """Initialise both tables from the deduplicated base table, unless they already exist."""
        if not self.ledger.versions():
            entries = cases.select("application_id", *self._columns).distinct()
            entry = struct(*self._columns)
            self.ledger.replace(
                entries.select(
                    "application_id",
                    lit(None).cast(_CHANGE_STAMP_TYPE).alias("stamp"),
                    entry.alias("added"),
                    when(lit(False), entry).alias("withdrawn"),
                )
            )
        if not self.groups.versions():
            counts = self._count(self.ledger.read(0).select("added.*"), lit(1))
            self.groups.replace(counts.withColumn("size_before", col("size")))

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes. Batches may overlap and arrive out of order."""
        batch = materialize(
            get_latest_changes(changes, self._columns).select(
                "application_id",
                struct("changed_at", "change_id").alias("stamp"),
                when(~col("deleted"), struct(*self._columns)).alias("added"),
            )
        )
        current_entries = (
            self.ledger.read()
            .join(batch.join_side, "application_id", "left_semi")
            .selectExpr(
                "application_id", "stamp AS standing_stamp", "added AS withdrawn"
            )
        )
        updates = materialize(
            batch.frame.join(current_entries, "application_id", "left")
            .filter("standing_stamp IS NULL OR stamp > standing_stamp")
            .drop("standing_stamp")
        )
        if updates.rows:
            self.ledger.upsert(updates.frame)
        self._catch_up()

    def read(self) -> DataFrame:
        """Return each group's ``path``, current counts and initial size (``size_before``)."""
        return self.groups.read()

    def _catch_up(self) -> None:
        groups_version = self.groups.latest_version()
        ledger_version = self.ledger.latest_version()
        if groups_version == ledger_version:
            return
        entries = (
            self.ledger.changes(after=groups_version, up_to=ledger_version)
            .selectExpr("stack(2, 1, added, -1, withdrawn) AS (sign, entry)")
            .filter("entry IS NOT NULL")
            .select("sign", "entry.*")
        )
        delta = materialize(
            self._count(entries, col("sign")).withColumn("size_before", lit(0))
        )
        affected = self.groups.read().join(delta.join_side, "path", "left_semi")
        sums = (F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "size_before"))
        self.groups.upsert(
            affected.unionByName(delta.frame).groupBy("path").agg(*sums), ledger_version
        )

    def _count(self, cases: DataFrame, sign: Column) -> DataFrame:
        cells = aggregate_cells(
            cases.withColumn("_sign", sign),
            self.settings.features,
            count_outcomes(self.settings),
            by=["_sign"],
        )
        signed = cells.selectExpr(
            "path", *(f"_sign * {name} AS {name}" for name in COUNT_COLUMNS)
        )
        return roll_up(signed, self.settings.all_depths[1:]).drop("depth")
