"""Read input tables by name.

``data_dir`` is either a folder with one ``NAME.parquet`` file or subfolder per table, or
``catalog:DATABASE``. Batch jobs can also read versioned tables written there by other jobs.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from coppice.functions.paths import quoted
from coppice.sources.folders import Folder
from coppice.sources.outputs import VersionedTable
from coppice.sources.schemas import TABLE_SCHEMAS, to_ddl, conform_to_schema

_CATALOG_PREFIX = "catalog:"


def get_catalog_table_name(data_dir: str, name: str) -> str | None:
    """Return the qualified catalog table name, or None if ``data_dir`` is a folder."""
    location = str(data_dir)
    return (
        f"{location.removeprefix(_CATALOG_PREFIX)}.{name}"
        if location.startswith(_CATALOG_PREFIX)
        else None
    )


def resolve_data_dir(spark: SparkSession, data_dir: str) -> str:
    """Fully qualify ``data_dir`` so it can be stored and used from any working directory."""
    return (
        str(data_dir)
        if get_catalog_table_name(data_dir, "any")
        else Folder(spark, data_dir).address
    )


def describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Provider`` and ``Location``."""
    metadata_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": table}
    )
    return {row.col_name: row.data_type for row in metadata_df.collect()}


def find_versioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable | None:
    """Return the versioned table ``name`` in ``data_dir``, or None if it does not exist."""
    table = VersionedTable(Folder(spark, f"{data_dir}/{name}"))
    return table if table.versions() else None


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``read_raw_table`` would find a table with this name."""
    if catalog_table := get_catalog_table_name(data_dir, name):
        return spark.catalog.tableExists(catalog_table)
    parquet_exists = Folder(spark, f"{data_dir}/{name}.parquet").exists()
    return parquet_exists or find_versioned_table(spark, data_dir, name) is not None


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table with its stored schema, without validation."""
    if not table_exists(spark, data_dir, name):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    if catalog_table := get_catalog_table_name(data_dir, name):
        return spark.table(catalog_table)
    if versioned_table := find_versioned_table(spark, data_dir, name):
        return versioned_table.read()
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    The stored schema is validated rather than overridden, because Parquet would fill a missing
    column with nulls and the jobs treat null as a valid value.
    """
    return conform_to_schema(read_raw_table(spark, data_dir, name), name)


def read_backlog(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but for a streaming source whose folder may still be empty."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], to_ddl(TABLE_SCHEMAS[name]))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if catalog_table := get_catalog_table_name(data_dir, name):
        return conform_to_schema(reader.table(catalog_table), name)
    # Validate the schema of the existing files.
    read_backlog(spark, data_dir, name)
    # File streams require a folder or a glob. The braces form a glob that also matches a file.
    return reader.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def row_position_hash(df: DataFrame) -> Column | None:
    """Hash each row's Parquet file name and index, or return None if unavailable (e.g. a view)."""
    try:
        metadata = df.metadataColumn("_metadata")
        position_hash = xxhash64(metadata["file_name"], metadata["row_index"])
        df.select(position_hash)
    except AnalysisException:
        return None
    return position_hash


def stable_row_hash(df: DataFrame) -> Column:
    """Return a hash for distributing rows that is deterministic across task retries.

    Prefers ``row_position_hash``, which distinguishes duplicates, and falls back to a content hash.
    """
    position_hash = row_position_hash(df)
    return (
        xxhash64(*map(quoted, df.columns)) if position_hash is None else position_hash
    )
