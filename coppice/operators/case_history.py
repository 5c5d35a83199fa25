"""A versioned case table with one version per month of changes."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, greatest, lit, struct

from coppice.functions.times import moment, period_start
from coppice.operators.changes import (
    get_latest_changes,
    summarize_changes_by_version,
    filter_valid_changes,
)
from coppice.operators.frames import literal_rows, materialize
from coppice.operators.joins import lookup_join
from coppice.sources.folders import Folder
from coppice.sources.outputs import CHANGE_VERSION, VersionedTable

_LOG_SCHEMA = """version bigint, month_start date, cases bigint, hits bigint,
    inserted bigint, deleted bigint, replaced bigint"""


class _LogEntry(NamedTuple):
    version: int
    month_start: date | None
    cases: int
    hits: int
    inserted: int = 0
    deleted: int = 0
    replaced: int = 0


class CaseHistory:
    """A versioned ``cases`` table and a commit ``log`` with one row per version.

    Each version stores only that month's changes. Versions are written before they are logged, so
    if a run fails between the two steps, the next run backfills the log.
    """

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.cases = VersionedTable(
            folder / "versioned_applications", key=["application_id"]
        )
        self.log = VersionedTable(folder / "version_history")

    def start_from(self, cases: DataFrame, version: int) -> None:
        """Write the deduplicated cases as the base version if no version exists yet."""
        if not self.cases.versions():
            self.cases.replace(cases.distinct(), version)

    def commit_months(
        self, changes: DataFrame, before: date | None = None
    ) -> DataFrame:
        """Commit a version for each new month that has ended by ``before``, and return the log.

        Late-arriving changes go into the next new version, or into a separate version if there is
        no new month. They are skipped if a newer change to the same case has already been applied.
        """
        entries = self._entries()
        entries += self._describe(entries[-1])
        last = entries[-1]
        pending = filter_valid_changes(changes).withColumn(
            "month", period_start("changed_at", "month")
        )
        if before:
            pending = pending.filter(col("changed_at") < moment(before.replace(day=1)))
        if last.month_start:
            pending = materialize(
                self._unapplied(pending, entries[0].version, last.version)
            ).frame

        pending_months = sorted(
            row.month for row in pending.select("month").distinct().collect()
        )
        if pending_months:
            months = [
                month
                for month in pending_months
                if month > (last.month_start or date.min)
            ]
            self._write(
                pending, dict(enumerate(months or [last.month_start], last.version + 1))
            )
            entries += self._describe(last)
        if self.log.latest_version() != entries[-1].version:
            log_df = literal_rows(
                self.spark, map(_LogEntry._asdict, entries), _LOG_SCHEMA
            )
            self.log.replace(log_df, entries[-1].version)
        return self.log.read()

    def _entries(self) -> list[_LogEntry]:
        if self.log.versions():
            return sorted(_LogEntry(*row) for row in self.log.read().collect())
        base_version = self.cases.versions()[0]
        cases, hits = (
            self.cases.read(base_version).agg(count("*"), count_if("hit")).first()
        )
        return [_LogEntry(base_version, None, cases, hits)]

    def _stored_changes(self, after: int, up_to: int) -> DataFrame:
        """Read each version's rows with the ``changed_at`` and ``change_id`` that produced them."""
        return self.cases.changes(
            after, up_to, changed_at="timestamp_ntz", change_id="long"
        )

    def _unapplied(
        self, changes: DataFrame, base_version: int, latest_version: int
    ) -> DataFrame:
        """Return the changes that are newer than the last change applied to their case."""
        sort_key = struct("changed_at", "change_id")
        stored = self._stored_changes(base_version, latest_version)
        applied = materialize(
            stored.groupBy("application_id").agg(F.max(sort_key).alias("applied"))
        )
        joined = lookup_join(changes, applied, ["application_id"])
        return joined.filter(col("applied").isNull() | (sort_key > col("applied")))

    def _write(self, changes: DataFrame, months: Mapping[int, date]) -> None:
        """Write one version per month in a single job. Earlier changes go into the first one."""
        rows = (
            {CHANGE_VERSION: version, "month": month}
            for version, month in months.items()
        )
        version_lookup = literal_rows(
            self.spark, rows, f"{CHANGE_VERSION} bigint, month date"
        )
        clamped = changes.withColumn(
            "month", greatest("month", lit(min(months.values())))
        )
        # Safe to broadcast: the lookup table has one row per month.
        versioned = clamped.join(broadcast(version_lookup), "month")
        monthly = get_latest_changes(
            versioned, self.cases.read().columns, by=[CHANGE_VERSION]
        )
        self.cases.upsert_each(monthly, list(months))

    def _describe(self, last: _LogEntry) -> list[_LogEntry]:
        """Build log entries for the versions after ``last`` from their stored changes."""
        if (latest_version := self.cases.latest_version()) == last.version:
            return []
        changes = self._stored_changes(last.version, latest_version)
        changes = changes.withColumnRenamed(CHANGE_VERSION, "version")
        latest_month = F.max(period_start("changed_at", "month"))
        months = dict(changes.groupBy("version").agg(latest_month).collect())
        entries = []
        for summary in sorted(
            summarize_changes_by_version(
                self.cases.read(last.version), changes
            ).collect()
        ):
            month = max(months[summary.version], last.month_start or date.min)
            totals = (
                last.cases + summary.inserted - summary.deleted,
                last.hits + summary.hits,
            )
            change_counts = (summary.inserted, summary.deleted, summary.replaced)
            entries.append(
                last := _LogEntry(summary.version, month, *totals, *change_counts)
            )
        return entries
