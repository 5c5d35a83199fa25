"""Resolve and load the version of the case table used by a build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from coppice.functions.fingerprint import fingerprint, row_hash
from coppice.sources.tables import (
    get_catalog_table_name,
    table_exists,
    read_raw_table,
    describe_table,
    find_versioned_table,
)

# Overrides for datasets whose commit history is not in the default ``NAME_versions`` table.
_HISTORY_TABLES = {"applications": "dataset_versions"}


def get_latest_version(history_df: DataFrame) -> int | None:
    """Return the highest ``version`` in a commit history, or None if it is empty."""
    latest_row = history_df.select("version").orderBy(desc("version")).first()
    return latest_row.version if latest_row else None


def compute_content_version(df: DataFrame) -> int:
    """Derive a surrogate commit version from a prefix of the table's fingerprint."""
    digest = df.select(fingerprint(df, count("*"), F.sum(row_hash(df)))).first()[0]
    return int(digest[:15], 16)


def dataset_version(spark: SparkSession, data_dir: str, dataset: str) -> int | None:
    """Return the current version of ``dataset``, to record with profiles built from it.

    Delta tables and versioned job outputs track their own versions. Other datasets use their
    history table, falling back to a content hash if they have none.
    """
    if table := get_catalog_table_name(data_dir, dataset):
        if _is_delta(spark, table):
            return get_latest_version(spark.sql(f"DESCRIBE HISTORY {table}"))
    elif versioned_table := find_versioned_table(spark, data_dir, dataset):
        return versioned_table.latest_version()

    history_table = _HISTORY_TABLES.get(dataset, f"{dataset}_versions")
    if table_exists(spark, data_dir, history_table):
        return get_latest_version(read_raw_table(spark, data_dir, history_table))
    return compute_content_version(read_raw_table(spark, data_dir, dataset))


def load_dataset_version(
    spark: SparkSession, data_dir: str, dataset: str, version: int | None
) -> DataFrame:
    """Read ``dataset`` at ``version``. Tables without time travel must still be at that version."""
    if table := get_catalog_table_name(data_dir, dataset):
        if table_exists(spark, data_dir, dataset) and _is_delta(spark, table):
            return spark.read.option("versionAsOf", version).table(table)
    elif versioned_table := find_versioned_table(spark, data_dir, dataset):
        return versioned_table.read(version)

    cases_df = read_raw_table(spark, data_dir, dataset)
    if (current_version := dataset_version(spark, data_dir, dataset)) != version:
        raise FileNotFoundError(
            f"version {version} of {dataset} cannot be read: {data_dir} is at version {current_version}"
        )
    return cases_df


def _is_delta(spark: SparkSession, table: str) -> bool:
    return describe_table(spark, table).get("Provider", "").lower() == "delta"
