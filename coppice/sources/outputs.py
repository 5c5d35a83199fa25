"""Job output tables, stored as versioned, immutable Parquet folders."""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from coppice.session import get_shared_folder
from coppice.settings import ProfileSettings, SettingsError
from coppice.sources.folders import Folder

DELETED = "deleted"
CHANGE_VERSION = "changes"
_SNAPSHOT = "snapshot"
_MERGED = "merged"
# Compact upserts into a new snapshot once they reach this fraction of the last snapshot's size.
_COMPACTION_RATIO = 0.25


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return ``output_dir``, defaulting to a unique path in the cluster's shared folder."""
    return Folder(
        spark, output_dir or f"{get_shared_folder(spark)}/coppice-{uuid.uuid4().hex}"
    )


def bind_folder_to_settings(folder: Folder, settings: ProfileSettings) -> Folder:
    """Tag a resumable job's folder with its settings hash and reject a mismatch on restart."""
    if folder.tag("settings") not in (None, settings.digest):
        raise SettingsError(f"{folder.location} was started with other settings")
    folder.set_tag("settings", settings.digest)
    return folder


def save(folder: Folder, frame: DataFrame) -> DataFrame:
    """Write ``frame`` as the latest version of the table in ``folder`` and read it back."""
    table = VersionedTable(folder)
    return table.read(table.replace(frame))


def save_split(
    folder: Folder, frame: DataFrame, table_name: Column, tables: Sequence[str]
) -> list[DataFrame]:
    """Like ``save``, but write several ``tables`` in one pass, routing rows by ``table_name``."""
    paths = {
        table: f"{table}/{_SNAPSHOT}={VersionedTable(folder / table).next_version()}"
        for table in tables
    }
    folder.publish_each(frame.withColumn("table_name", table_name), "table_name", paths)
    return [(folder / path).read(frame.schema) for path in paths.values()]


def save_model(folder: Folder, write_fn: Callable[[str], None]) -> str:
    """Save a new model version with ``write_fn``, keeping earlier ones, and return its path."""
    name = f"model={sum(name.startswith('model=') for name in folder.names())}"
    folder.publish_with(name, write_fn)
    return (folder / name).location


class VersionedTable:
    """A table with time travel to every version. Concurrent writers are not supported.

    Version N is either a ``snapshot=N`` folder with all rows or a ``changes=N`` folder with the
    rows upserted by ``key``, so upsert cost scales with the change rather than the table size.

    Compaction runs after every ``compact_after`` upserts, which bounds the number of folders a
    read scans. It writes a new snapshot if the changes are large enough to justify rewriting the
    table, and otherwise merges them into ``merged=N``.

    With ``sole_writer`` (e.g. for a stream), the folder listing is cached once and updated on
    each write.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str] = (),
        compact_after: int = 32,
        sole_writer: bool = False,
    ) -> None:
        self.folder = folder
        self._key = list(key)
        self.compact_after = compact_after
        self._schemas: dict[int, StructType] = {}
        self._remembered = folder.names() if sole_writer else None

    @property
    def key(self) -> list[str]:
        """The upsert key columns, stored with the table so readers need not specify them."""
        if not self._key and (stored_key := self.folder.tag("key")):
            self._key = stored_key.split(",")
        return self._key

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted({*self._numbers(_SNAPSHOT), *self._numbers(CHANGE_VERSION)})

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        versions = self.versions()
        version = max(versions, default=0) if version is None else version
        if version not in versions:
            raise FileNotFoundError(f"{self.folder.location} has no version {version}")
        base_version = self._snapshot_for(version)
        base_df = self._snapshot(base_version)
        if base_version == version:
            return base_df
        changes_df = self._changes_since(base_version, version)
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
            *base_df.columns
        )
        if version > base_version + 1:
            changes_df = self._newest_per_key(changes_df)
        return unchanged_df.unionByName(
            changes_df.filter(f"{DELETED} IS NOT TRUE").select(*base_df.columns)
        )

    def changes(self, after: int, up_to: int, **extra: str) -> DataFrame:
        """Read the upserts in versions ``(after, up_to]``, with ``DELETED`` and ``CHANGE_VERSION``.

        ``extra`` maps any upserted columns outside the table's schema to their data types.
        """
        schema = self._change_schema(after, **extra)
        paths = [
            f"{self.folder.location}/{CHANGE_VERSION}={version}"
            for version in self._numbers(CHANGE_VERSION)
            if after < version <= up_to
        ]
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.location
        )
        return reader.parquet(*paths)

    def replace(self, frame: DataFrame, version: int | None = None) -> int:
        """Write ``frame`` as a full snapshot and return its version number."""
        version = self.next_version() if version is None else version
        if self.key:
            self.folder.set_tag("key", ",".join(self.key))
        self._publish(f"{_SNAPSHOT}={version}", frame)
        self._schemas[version] = frame.schema
        return version

    def upsert(self, frame: DataFrame, version: int | None = None) -> int:
        """Upsert ``frame`` by key and return the new version number.

        Keys must be unique. Once the table exists, a row with ``DELETED`` set to true is a
        tombstone that deletes its key.
        """
        if not self.versions():
            return self.replace(frame, version)
        version = self.next_version() if version is None else version
        self._publish(f"{CHANGE_VERSION}={version}", frame)
        self._compact_if_due(version)
        return version

    def upsert_each(self, frame: DataFrame, versions: Sequence[int]) -> None:
        """Upsert several versions in one job, partitioning rows by ``CHANGE_VERSION``."""
        names = {version: f"{CHANGE_VERSION}={version}" for version in sorted(versions)}
        self.folder.publish_each(frame, CHANGE_VERSION, names)
        self._remember(*names.values())
        self._compact_if_due(max(versions))

    def _compact_if_due(self, version: int) -> None:
        base_version = self._snapshot_for(version)
        merged_version = self._merge_for(base_version, version)
        pending_versions = [
            v for v in self._numbers(CHANGE_VERSION) if v > merged_version
        ]
        if len(pending_versions) < self.compact_after:
            return
        names = [f"{CHANGE_VERSION}={v}" for v in pending_versions]
        if merged_version > base_version:
            names.append(f"{_MERGED}={merged_version}")
        change_bytes = sum((self.folder / name).size_in_bytes() for name in names)
        if (
            change_bytes
            >= _COMPACTION_RATIO
            * (self.folder / f"{_SNAPSHOT}={base_version}").size_in_bytes()
        ):
            self.replace(self.read(version), version)
        else:
            merged_df = self._newest_per_key(self._changes_since(base_version, version))
            self._publish(f"{_MERGED}={version}", merged_df)

    def _changes_since(self, base_version: int, version: int) -> DataFrame:
        """Read the upserts since a snapshot from the latest merge and any later change folders."""
        merged_version = self._merge_for(base_version, version)
        if merged_version == base_version:
            return self.changes(base_version, version)
        merged_df = (self.folder / f"{_MERGED}={merged_version}").read(
            self._change_schema(base_version)
        )
        return (
            merged_df
            if merged_version == version
            else merged_df.union(self.changes(merged_version, version))
        )

    def _newest_per_key(self, changes_df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(CHANGE_VERSION))
        )
        return changes_df.withColumn("_age", rank).filter("_age = 1").drop("_age")

    def _change_schema(self, version: int, **extra: str) -> StructType:
        schema = StructType(
            list(self._snapshot(self._snapshot_for(version)).schema.fields)
        )
        for name, dtype in {
            **extra,
            DELETED: "boolean",
            CHANGE_VERSION: "long",
        }.items():
            schema.add(name, dtype)
        return schema

    def _publish(self, name: str, frame: DataFrame) -> None:
        self.folder.publish(name, frame)
        self._remember(name)

    def _remember(self, *names: str) -> None:
        if self._remembered is not None:
            self._remembered += names

    def _merge_for(self, base_version: int, version: int) -> int:
        return max(v for v in (base_version, *self._numbers(_MERGED)) if v <= version)

    def _snapshot_for(self, version: int) -> int:
        return max(v for v in self._numbers(_SNAPSHOT) if v <= version)

    def _snapshot(self, version: int) -> DataFrame:
        snapshot_df = (self.folder / f"{_SNAPSHOT}={version}").read(
            self._schemas.get(version)
        )
        self._schemas[version] = snapshot_df.schema
        return snapshot_df

    def _numbers(self, prefix: str) -> list[int]:
        names = self.folder.names() if self._remembered is None else self._remembered
        matches = (re.fullmatch(rf"{prefix}=(-?\d+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)
