"""Atomic writes of Parquet folders.

Data is written to a hidden staging folder and renamed on completion, so readers never see partial
output from a running or interrupted job. Like a streaming checkpoint, this requires a file system
with atomic renames. Existing folders are never overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A folder on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.location}/{name}")

    @property
    def parent(self) -> Self:
        return type(self)(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    @property
    def address(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> str:
        """Create the folder if it does not exist and return its fully qualified URI."""
        self._files.mkdirs(self._path)
        return self.address

    def names(self) -> list[str]:
        """List the names of the folder's files and subfolders."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def tag(self, name: str) -> str | None:
        """Return the value stored by ``set_tag`` for ``name``, or None if it is not set."""
        prefix = f"_{name}-"
        entries = (entry for entry in self.names() if entry.startswith(prefix))
        return next((entry.removeprefix(prefix) for entry in entries), None)

    def set_tag(self, name: str, value: str) -> None:
        """Store a short, write-once metadata tag in the name of a hidden subfolder."""
        (self / f"_{name}-{value}").create()

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the folder as Parquet. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location)

    def publish(self, name: str, df: DataFrame) -> None:
        """Atomically write ``df`` to the new subfolder ``name``."""
        self.publish_with(name, df.write.parquet)

    def publish_with(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, then rename it to the new subfolder ``name``."""
        staging = self._staging()
        write_fn(staging.location)
        staging._rename(self / name)

    def publish_each(
        self, df: DataFrame, column: str, names: Mapping[object, str]
    ) -> None:
        """Write ``df`` partitioned by ``column`` in a single job.

        ``names`` maps partition values to new subfolders, which are published in that order.
        A value with no rows produces an empty table.
        """
        staging = self._staging()
        df.write.parquet(staging.location, partitionBy=column)
        for value, name in names.items():
            partition = staging / f"{column}={value}"
            if partition.exists():
                partition._rename(self / name)
            else:
                self.publish(name, df.drop(column).limit(0))
        self._files.delete(staging._path, True)

    def _staging(self) -> Self:
        return self / f"_staging-{uuid.uuid4().hex}"

    def _rename(self, target: Self) -> None:
        if target.exists():
            raise FileExistsError(f"{target.location} has been written by another run")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.location} to {target.location}")
