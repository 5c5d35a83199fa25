"""Strict parsing of intake messages, validating each payload field against the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    explode,
    expr,
    is_variant_null,
    schema_of_variant,
    struct,
    when,
)

from coppice.functions.strict_json import with_json_object
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.sources.schemas import FEATURE_COLUMNS, INTAKE_PAYLOAD_SCHEMA

# Maps each declared type to the variant type that its JSON value must have.
_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "timestamp_ntz": "STRING",
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into typed columns and add ``problem``, for batch or streaming input.

    ``problem`` is ``malformed`` if the payload is not a single JSON object, ``bad_id`` if it has no
    integer ``application_id``, ``bad_feature`` if a feature has the wrong type, and otherwise null.
    Fields that are missing, null or of the wrong type are parsed as null.
    """
    fields = col("_fields")
    values = {
        name: _cast_variant_strict(fields[name], data_type)
        for name, data_type in INTAKE_PAYLOAD_SCHEMA.items()
    }
    cast_failures = [
        _has_value(fields[name]) & col(name).isNull() for name in FEATURE_COLUMNS
    ]
    problem = (
        when(fields.isNull(), "malformed")
        .when(col("application_id").isNull(), "bad_id")
        .when(exists(array(*cast_failures), lambda failed: failed), "bad_feature")
    )
    # Pushing down a filter on ``problem`` would duplicate all the parsing. Exploding a
    # single-element array blocks predicate pushdown, as the filter cannot cross a generator.
    return (
        with_json_object(messages, "_fields", "payload", INTAKE_PAYLOAD_SCHEMA)
        .withColumns(values)
        .withColumn("problem", explode(array(problem)))
        .drop("_fields")
    )


def with_status(parsed: DataFrame) -> DataFrame:
    """Add a ``status`` column to parsed messages.

    Invalid messages use their ``problem`` as the status. Among valid ones, the latest for each
    application is ``accepted`` and the others are ``superseded``.
    """
    resubmissions = (
        parsed.filter("problem IS NULL")
        .groupBy("application_id")
        .agg(
            count("*").alias("messages"),
            F.max(struct("received_at", "message_id")).alias("newest"),
        )
        .filter("messages > 1")
        .selectExpr("application_id", "newest.message_id AS _newest_id")
    )
    status = expr(
        "coalesce(problem, if(message_id != _newest_id, 'superseded', 'accepted'))"
    )
    joined = lookup_join(parsed, materialize(resubmissions), ["application_id"])
    return joined.withColumn("status", status).drop("_newest_id")


def _cast_variant_strict(value: Column, data_type: str) -> Column:
    return when(
        schema_of_variant(value) == _JSON_TYPES[data_type], value.try_cast(data_type)
    )


def _has_value(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)
