"""The catalog table that stores all published profile sets."""

import hashlib
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.functions.paths import quoted
from coppice.session import get_profile_store_name
from coppice.settings import STORED_COLUMNS, ProfileSettings, SettingsError
from coppice.sources.folders import Folder
from coppice.sources.outputs import resolve_output_folder
from coppice.sources.schemas import TABLE_SCHEMAS, to_ddl, conform_to_schema
from coppice.sources.tables import table_exists, read_table, describe_table

# Externally built sets have nulls in the columns that are not part of ``published_profiles``.
_STORE_SCHEMA = {
    **TABLE_SCHEMAS["published_profiles"],
    "profile_index": "bigint",
    **STORED_COLUMNS,
    "dataset_location": "string",
}


def read_published_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currently published profile sets. All jobs, streams and reports use this reader.

    Uses the session's profile store if one is configured, otherwise ``published_profiles``.
    """
    if not (table := get_profile_store_name(spark)):
        return read_table(spark, data_dir, "published_profiles")
    if not spark.catalog.tableExists(table):
        raise FileNotFoundError(f"there is no profile store {table} in the catalog")
    spark.catalog.refreshTable(table)
    return conform_to_schema(spark.table(table), "published_profiles")


def compute_set_key(
    settings: ProfileSettings, dataset: str, dataset_version: int | None
) -> str:
    """Compute a profile set's key by hashing all inputs that determine its content."""
    return _digest(f"{settings.digest} {dataset} {dataset_version}")


class ProfileStore:
    """A Parquet table in the catalog with one partition per profile set.

    A partition is registered only after its files are fully written, so sets become visible
    atomically. Opening the store recovers partitions that an interrupted run left unregistered.
    """

    def __init__(self, folder: Folder, table: str | None = None) -> None:
        location = folder.create()
        self.folder = folder
        self.table = table or f"profile_store_{_digest(location)}"
        self._sql_name = ".".join(quoted(part) for part in self.table.split("."))
        if (
            registered := _get_table_folder(folder.spark, self.table)
        ) and registered.address != location:
            raise SettingsError(
                f"{self.table} is kept in {registered.location}, not in {location}"
            )
        folder.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({to_ddl(_STORE_SCHEMA)}, set_key string) "
            "USING parquet PARTITIONED BY (set_key) LOCATION {location}",
            location=location,
        )
        if not self.is_empty():
            self._register_sets()

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str | None, table: str | None = None
    ) -> Self:
        """Open the store ``table`` (default: the session's), or create it in ``output_dir``.

        An existing store keeps its catalog location, and a conflicting ``output_dir`` is rejected.
        """
        table = table or get_profile_store_name(spark)
        existing = _get_table_folder(spark, table) if table and not output_dir else None
        return cls(
            existing or resolve_output_folder(spark, output_dir) / "profile_store",
            table,
        )

    def start_from(self, data_dir: str) -> None:
        """Seed an empty store from ``published_profiles``, if that table exists."""
        spark = self.folder.spark
        if self.is_empty() and table_exists(spark, data_dir, "published_profiles"):
            self.add("imported", read_table(spark, data_dir, "published_profiles"))

    def is_empty(self) -> bool:
        return not any(name.startswith("set_key=") for name in self.folder.names())

    def has(self, key: str) -> bool:
        return (self.folder / f"set_key={key}").exists()

    def add(self, key: str, profiles_df: DataFrame) -> None:
        """Append ``profiles_df`` as a new partition for ``key``."""
        cast_exprs = [
            f"CAST({name if name in profiles_df.columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in _STORE_SCHEMA.items()
        ]
        self.folder.publish(f"set_key={key}", profiles_df.selectExpr(*cast_exprs))
        self._register_sets()

    def read(self, key: str | None = None) -> DataFrame:
        """Read the whole store, or only the partition for ``key``."""
        profiles_df = self.folder.spark.table(self._sql_name)
        return profiles_df if key is None else profiles_df.filter(col("set_key") == key)

    def _register_sets(self) -> None:
        self.folder.spark.catalog.recoverPartitions(self._sql_name)


def _get_table_folder(spark: SparkSession, table: str) -> Folder | None:
    if not spark.catalog.tableExists(table):
        return None
    return Folder(spark, describe_table(spark, table)["Location"])


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:20]
