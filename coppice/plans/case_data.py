"""Jobs that prepare, validate and fingerprint the case table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    lit,
    size,
    when,
)

from coppice.defaults import FEATURES
from coppice.functions.fingerprint import fingerprint, row_hash
from coppice.functions.times import period_start
from coppice.operators.frames import materialize
from coppice.operators.intake import parse_messages, with_status
from coppice.operators.validation import with_validation_errors
from coppice.plans.inputs import load_labelled_cases, deduplicate_applications
from coppice.sources.outputs import resolve_output_folder, save, save_split
from coppice.sources.schemas import INTAKE_PAYLOAD_SCHEMA
from coppice.sources.tables import read_table, stable_row_hash

log = logging.getLogger(__name__)

_CHECKED_TABLE = "checked_applications"
_QUARANTINE_TABLE = "quarantined_applications"


def prepare_case_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_end: date = date(2026, 1, 1),
) -> DataFrame:
    """Write five years of applications, labelled with refusals and later hits, to ``cases``.

    Applications already in the case table keep their values. An arrival is included once its latest
    decision is an approval or refusal. It is labelled as a hit if a source reports an incident
    involving the applicant that occurred after the approval.

    A rerun writes a new version that supersedes the previous one. To use it in ``build_profiles``,
    pass the output folder as ``data_dir`` and ``cases`` as ``dataset``.
    """
    cases = load_labelled_cases(spark, data_dir, window_end)
    return save(resolve_output_folder(spark, output_dir) / "cases", cases)


def validate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the case table before a build, and quarantine invalid rows with their errors.

    A row is invalid if it is duplicated, has a null feature or outcome, has conflicting outcomes,
    or has invalid timestamps. A missing column or an incorrect column type fails the job.

    A single pass writes invalid rows to ``quarantined_applications`` and valid rows to
    ``checked_applications``, which ``build_profiles`` can use as its ``dataset``. Both row counts
    are logged. Returns one row per application and ``fault``.
    """
    applications = read_table(spark, data_dir, "applications")
    # Distinguishing duplicates lets a join avoid skew from a heavily duplicated application.
    validated = with_validation_errors(
        applications.withColumn("_row", stable_row_hash(applications))
    ).drop("_row")
    table_name = when(size("faults") == 0, _CHECKED_TABLE).otherwise(_QUARANTINE_TABLE)
    folder = resolve_output_folder(spark, output_dir)
    valid_rows, invalid_rows = save_split(
        folder, validated, table_name, [_CHECKED_TABLE, _QUARANTINE_TABLE]
    )

    counts = (valid_rows.count(), invalid_rows.count())
    log.info("%d rows: %d checked, %d quarantined", sum(counts), *counts)
    errors = deduplicate_applications(invalid_rows, "faults", "copies")
    return errors.select("application_id", explode("faults").alias("fault"), "copies")


def ingest_intake_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw messages, keep the latest per application, and quarantine invalid ones.

    Accepted messages are written to the typed table ``intake_applications``. Those with status
    ``malformed``, ``bad_id`` or ``bad_feature`` are written to ``intake_quarantine`` with their
    payload. Returns every message's ``status``, with its features if it is valid.
    """
    is_valid = col("problem").isNull()
    parsed = parse_messages(read_table(spark, data_dir, "intake_messages"))
    parsed = parsed.withColumn("payload", when(~is_valid, col("payload")))
    messages = with_status(materialize(parsed).frame)

    folder = resolve_output_folder(spark, output_dir)
    metadata_columns = ("message_id", "received_at")
    accepted = messages.filter("status = 'accepted'").select(
        *INTAKE_PAYLOAD_SCHEMA, *metadata_columns
    )
    save(folder / "intake_applications", accepted)
    quarantined = messages.filter(~is_valid).select(
        *metadata_columns, "payload", "status"
    )
    save(folder / "intake_quarantine", quarantined)

    features = (when(is_valid, col(name)).alias(name) for name in FEATURES)
    return messages.select("message_id", "status", "application_id", *features)


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content fingerprints of the case table, overall and per submission month.

    A fingerprint identifies a build's input when the table has no commit history. It is independent
    of row order and file layout, and the monthly fingerprints show where two tables differ.
    ``scope`` is a month such as ``2021-03``, ``unknown`` for null submission times, or ``all``.
    """
    applications = read_table(spark, data_dir, "applications")
    aggregations = [
        F.sum(name).alias(name) for name in ("row_count", "cases", "hash_sum")
    ]
    monthly_totals = (
        applications.groupBy(
            "application_id", period_start("submitted_at", "month").alias("month")
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(row_hash(applications)).alias("hash_sum"),
        )
        .withColumn("cases", lit(1))
        .groupBy("month")
        .agg(*aggregations)
    )
    month = coalesce(date_format("month", "yyyy-MM"), lit("unknown"))
    zero_totals = spark.sql(
        "SELECT 'all' AS scope, 0 AS row_count, 0 AS cases, 0 AS hash_sum"
    )
    digest = fingerprint(applications, col("row_count"), col("hash_sum"))
    # Duplicates of an application fall in the same month, so monthly case counts sum to the total.
    return (
        monthly_totals.withColumn("scope", explode(array(lit("all"), month)))
        .unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("scope")
        .agg(*aggregations)
        .select("scope", "row_count", "cases", digest.alias("fingerprint"))
    )
