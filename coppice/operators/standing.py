"""Persisted assignments, with undecided applications reassigned using the active profile set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from coppice.defaults import FEATURES
from coppice.operators.matching import RuleBook, assign_once
from coppice.sources.folders import Folder
from coppice.sources.outputs import VersionedTable


class CurrentAssignments:
    """One row per application, with ``is_open``, its initial type (``old_type``) and its profile.

    An application is open until it has any decision.
    """

    def __init__(
        self, folder: Folder, arrivals: DataFrame, decisions: DataFrame
    ) -> None:
        self.table = VersionedTable(
            folder / "standing_assignments", key=["application_id"]
        )
        self._arrivals = arrivals
        self._decided = decisions.selectExpr(
            "application_id", "true AS decided"
        ).distinct()

    def start_under(self, profiles: DataFrame) -> None:
        """Initialize the table, if missing, by assigning all applications using ``profiles``."""
        if not self.table.versions():
            self.table.replace(self._assigned_under(profiles))

    def move_to(self, profiles: DataFrame) -> DataFrame:
        """Assign open and new applications using ``profiles``, and return the updated table.

        Only new or changed rows are upserted, so the operation is idempotent.
        """
        stored_row = col("stored")
        needs_assignment = col("is_open") | stored_row.isNull()
        profile_columns = (
            when(needs_assignment, col(name)).otherwise(stored_row[name]).alias(name)
            for name in ("profile_id", "profile_type")
        )
        old_type = coalesce(stored_row["old_type"], "old_type").alias("old_type")
        stored_assignments = self.table.read().select(
            "application_id", struct("*").alias("stored")
        )
        self.table.upsert(
            self._assigned_under(profiles)
            .join(stored_assignments, "application_id", "left")
            .withColumn(
                "wanted",
                struct("application_id", "is_open", old_type, *profile_columns),
            )
            .filter(~col("wanted").eqNullSafe(stored_row))
            .select("wanted.*")
        )
        return self.table.read()

    def _assigned_under(self, profiles: DataFrame) -> DataFrame:
        rule_book = RuleBook.of_published(profiles, FEATURES)
        assignments = assign_once(
            self._arrivals, rule_book, FEATURES, ["application_id"]
        )
        return assignments.join(self._decided, "application_id", "left").selectExpr(
            "application_id",
            "decided IS NULL AS is_open",
            "profile_type AS old_type",
            "profile_id",
            "profile_type",
        )
