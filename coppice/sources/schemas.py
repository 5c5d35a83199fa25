"""Input table schemas and schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from coppice.defaults import SOURCES
from coppice.settings import ProfileSettings

FEATURE_COLUMNS = {
    "purpose": "string",
    "channel": "string",
    "office": "string",
    "sponsored": "boolean",
    "stay_band": "int",
    "entry_type": "string",
    "sector": "string",
}
_SUBMISSION_COLUMNS = {
    "application_id": "bigint",
    "applicant_id": "bigint",
    "agency_id": "bigint",
    "submitted_at": "timestamp_ntz",
}
_DETAIL_COLUMNS = {
    "audit_group": "string",
    "declared_funds": "bigint",
    "remarks": "string",
}
_APPLICATION_SCHEMA = {
    **_SUBMISSION_COLUMNS,
    "decided_at": "timestamp_ntz",
    **FEATURE_COLUMNS,
    **dict.fromkeys(("hit", "refused", *SOURCES), "boolean"),
    **_DETAIL_COLUMNS,
}

INTAKE_PAYLOAD_SCHEMA = {**_SUBMISSION_COLUMNS, **FEATURE_COLUMNS, "remarks": "string"}

TABLE_SCHEMAS = {
    "applications": _APPLICATION_SCHEMA,
    "application_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        **_APPLICATION_SCHEMA,
    },
    "arrivals": {
        **_SUBMISSION_COLUMNS,
        "received_at": "timestamp_ntz",
        **FEATURE_COLUMNS,
        **_DETAIL_COLUMNS,
    },
    "decisions": {
        "decision_id": "bigint",
        "application_id": "bigint",
        "decided_at": "timestamp_ntz",
        "recorded_at": "timestamp_ntz",
        "outcome": "string",
    },
    "hit_reports": {
        "hit_id": "bigint",
        "applicant_id": "bigint",
        "source": "string",
        "occurred_at": "timestamp_ntz",
        "reported_at": "timestamp_ntz",
        "details": "string",
    },
    "intake_messages": {
        "message_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "saved_trees": {
        "node_id": "bigint",
        "tree_id": "bigint",
        "parent_id": "bigint",
        "feature": "string",
        "feature_value": "string",
        "profile_type": "string",
        "total_count": "bigint",
        "hit_percentage": "double",
        "refusal_percentage": "double",
        "hit_counts": "array<bigint>",
    },
    "published_profiles": {
        "profile_id": "bigint",
        "features": "array<struct<name:string,value:string>>",
        "hit_counts": "array<struct<source:string,hits:bigint>>",
        "hit_percentage": "double",
        "refusal_percentage": "double",
        "size": "bigint",
        "profile_type": "string",
        "created_at": "timestamp_ntz",
        "parameter_set": "string",
        "dataset": "string",
        "dataset_version": "bigint",
    },
    "parameter_sets": {
        "set_id": "bigint",
        "features_ordered": "array<string>",
        "chance_max_hit": "double",
        "chance_max_refusal": "double",
        "risk_min_hit": "double",
        "min_group_size": "int",
        "min_depth": "int",
    },
    "dataset_versions": {
        "version": "bigint",
        "committed_at": "timestamp_ntz",
        "operation": "string",
    },
    "hit_sources": {"source": "string", "label": "string"},
    "score_weights": {"factor": "string", "weight": "int"},
    "track_limits": {"track": "string", "min_score": "int"},
}

# Alternative storage types accepted for each declared type.
_COMPATIBLE_TYPES = {
    "timestamp_ntz": ("timestamp",),
    "bigint": ("int",),
    "double": ("float",),
}

# Features are categorical. Outcomes are cast to integers, so they accept the same types.
_CATEGORICAL_TYPES = ("string", "boolean", "tinyint", "smallint", "int", "bigint")


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the declared schema of ``table``.

    Raises ``SchemaError`` if a column is missing or has an incompatible type. Time-zone-aware
    timestamps are converted to local time in the session time zone.
    """
    expected = list(TABLE_SCHEMAS[table].items())
    _check_schema(
        df,
        table,
        (
            (name, (dtype, *_COMPATIBLE_TYPES.get(dtype, ())))
            for name, dtype in expected
        ),
    )
    if df.dtypes == expected:
        return df
    return df.select(*(df[name].cast(dtype) for name, dtype in expected))


def check_categorical(df: DataFrame, columns: Iterable[str]) -> None:
    """Validate that ``columns`` are strings, integers or booleans. Bin other numerics first."""
    _check_schema(
        df, "the case table", ((name, _CATEGORICAL_TYPES) for name in columns)
    )


def check_cases(cases_df: DataFrame, settings: ProfileSettings) -> None:
    """Validate the feature and outcome columns required to build a tree with ``settings``."""
    outcome_columns = (
        settings.hit_column,
        settings.refusal_column,
        *settings.source_columns,
    )
    check_categorical(cases_df, (*settings.features, *outcome_columns))


def _check_schema(
    df: DataFrame, table: str, expected: Iterable[tuple[str, tuple[str, ...]]]
) -> None:
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"column {name} is {actual_types[name]} but must be {' or '.join(allowed_types)}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, allowed_types in expected
        if actual_types.get(name) not in allowed_types
    ]
    if errors:
        raise SchemaError(f"cannot use {table}: {'; '.join(errors)}")
