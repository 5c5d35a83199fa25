"""Data quality checks for input rows, each defined by a SQL predicate that is true on failure."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from coppice.defaults import FEATURES, SOURCES
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join

APPLICATION_CHECKS = {
    "repeated": "copies > 1",
    "null_feature": " OR ".join(f"{name} IS NULL" for name in FEATURES),
    "null_outcome": "hit IS NULL OR refused IS NULL",
    "source_mismatch": f"hit != (({' OR '.join(SOURCES)}) IS TRUE)",
    "hit_on_refusal": "hit AND refused",
    "bad_time": "submitted_at IS NULL OR submitted_at > decided_at",
}

# These checks expect each decision to be joined with its application's ``submitted_at``.
DECISION_CHECKS = {
    "unknown_application": "submitted_at IS NULL",
    "unknown_outcome": "(outcome IN ('approved', 'refused', 'withdrawn')) IS NOT TRUE",
    "before_submission": "decided_at < submitted_at",
    "recorded_early": "recorded_at < decided_at",
}


def get_failed_checks(checks: Mapping[str, str]) -> Column:
    """Return an array column with the names of the ``checks`` that a row fails."""
    return expr(
        " || ".join(f"if({checks[name]}, array('{name}'), array())" for name in checks)
    )


def with_validation_errors(applications: DataFrame) -> DataFrame:
    """Add ``copies``, the row count per application ID, and ``faults``, the row's failed checks."""
    duplicate_counts = (
        applications.groupBy("application_id")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup_join(applications, materialize(duplicate_counts), ["application_id"])
        .fillna(1, "copies")
        .withColumn("faults", get_failed_checks(APPLICATION_CHECKS))
    )
