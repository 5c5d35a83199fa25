"""Link applications to their decisions and to reports about their applicants.

Reports are keyed by applicant. One applicant may have a very large number of both applications and
reports, so a many-to-many join between the two is always avoided.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.running import MAX, MIN, SUM, with_running_aggregates


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the ``decided_at`` and ``outcome`` of each application's latest decision."""
    return (
        decisions.groupBy("application_id")
        .agg(F.max(struct("decided_at", "decision_id", "outcome")).alias("latest"))
        .select("application_id", "latest.decided_at", "latest.outcome")
    )


def get_decided_applications(decisions: DataFrame) -> DataFrame:
    """Return ``decided_at`` and ``refused`` where the latest decision is approved or refused."""
    return (
        get_latest_decisions(decisions)
        .filter("outcome IN ('approved', 'refused')")
        .selectExpr("application_id", "decided_at", "outcome = 'refused' AS refused")
    )


def get_approved_applications(
    applications: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the applications whose latest decision is an approval, with ``approved_at``."""
    approvals = get_decided_applications(decisions).filter("NOT refused")
    return applications.join(
        approvals.selectExpr("application_id", "decided_at AS approved_at"),
        "application_id",
    )


def filter_reports_by_source(reports: DataFrame, sources: DataFrame) -> DataFrame:
    """Filter batch or streaming reports to those from ``sources`` with an ``applicant_id``."""
    allowed = materialize(sources.select("source"))
    return lookup_join(
        reports.filter("applicant_id IS NOT NULL"), allowed, ["source"], "left_semi"
    )


def label_outcomes(
    applications: DataFrame,
    decisions: DataFrame,
    reports: DataFrame,
    sources: Sequence[str],
) -> DataFrame:
    """Return one case per decided application, with ``refused``, ``hit`` and a flag per source.

    A flag is true if the application was approved and the source reported a later incident. This
    only requires the applicant's latest incident per source.
    """
    source = col("source")
    occurred_at = col("occurred_at")
    latest_incidents = materialize(
        reports.filter(col("applicant_id").isNotNull() & source.isin(*sources))
        .groupBy("applicant_id")
        .agg(
            *(F.max(when(source == name, occurred_at)).alias(name) for name in sources)
        )
    )
    decided = applications.distinct().join(
        get_decided_applications(decisions), "application_id"
    )
    flags = {
        name: expr(f"NOT refused AND ({name} > decided_at) IS TRUE") for name in sources
    }
    return (
        lookup_join(decided, latest_incidents, ["applicant_id"], keys_like=applications)
        .withColumns(flags)
        .withColumn("hit", expr(" OR ".join(sources)))
    )


def count_reports_after(
    applications: DataFrame, time_col: str, reports: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the incidents that occurred strictly after each application's ``time_col``.

    Returns one row per application and report group (``by``) with at least one incident, holding
    the count of distinct ``reports`` and the timestamp of the ``nearest``. ``applications`` must be
    deduplicated, and is scanned more than once.
    """
    return _count_reports(
        applications, time_col, reports, "occurred_at", by, later=True
    )


def count_reports_as_of(
    applications: DataFrame, time_col: str, reports: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``count_reports_after``, but count reports made at or before ``time_col``."""
    return _count_reports(
        applications, time_col, reports, "reported_at", by, later=False
    )


def _count_reports(
    applications: DataFrame,
    time_col: str,
    reports: DataFrame,
    report_time_col: str,
    by: Sequence[str],
    later: bool,
) -> DataFrame:
    """Union applications with reports and compute running totals per applicant in time order."""
    group_cols = ["applicant_id", *by]
    events = reports.selectExpr(
        "hit_id AS _id", *group_cols, f"{report_time_col} AS _at"
    ).dropna()
    # Only applications with at least one report to count need to be included in the union.
    bounds = events.groupBy(*group_cols).agg(
        (F.max if later else F.min)("_at").alias("_farthest")
    )
    application_rows = (
        lookup_join(applications, materialize(bounds), ["applicant_id"], "inner")
        .filter(f"_farthest > {time_col}" if later else f"_farthest <= {time_col}")
        .selectExpr("*", "application_id AS _id", f"{time_col} AS _at", "true AS _asks")
    )
    report_rows = events.distinct().selectExpr(
        "*", "false AS _asks", "1 AS reports", "_at AS nearest"
    )
    # On equal timestamps, a report sorts before the application in ascending order and after it in
    # descending order, so "as of" counts include it and "after" counts exclude it.
    totals = with_running_aggregates(
        application_rows.unionByName(report_rows, allowMissingColumns=True),
        group_cols,
        ["_at", "_asks", "_id"],
        descending=later,
        reports=SUM,
        nearest=MIN if later else MAX,
    )
    return totals.filter("_asks").select(
        *applications.columns, *by, "reports", "nearest"
    )
