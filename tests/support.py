"""Helpers to write small tables and to compare results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import from_arrow_type

from coppice.operators.frames import literal_rows
from coppice.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from coppice.sources.folders import Folder
from coppice.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name:string,value:string>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string()})
    ),
    "array<struct<source:string,hits:bigint>>": pa.list_(
        pa.struct({"source": pa.string(), "hits": pa.int64()})
    ),
}

# Spark settings that force small test tables through the large-data code paths.
LARGE_DATA_CONFIG = {
    MAX_BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def add_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table in ``TABLE_SCHEMAS``. Missing columns default to null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table_name].items()}
    )
    part_number = len(list(table_dir.iterdir()))
    # Write, then rename, so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> None:
    """Write every table in ``TABLE_SCHEMAS``. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, rows_by_table.get(table_name, []))


def profile(
    profile_id: int, profile_type: str, created_at: datetime, **features: str | None
) -> dict:
    """Build a ``published_profiles`` row."""
    return {
        "profile_id": profile_id,
        "features": [
            {"name": name, "value": value} for name, value in features.items()
        ],
        "profile_type": profile_type,
        "created_at": created_at,
    }


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples."""
    columns = literal_rows(spark, [], schema).columns
    return literal_rows(spark, (dict(zip(columns, row)) for row in rows), schema)


@contextmanager
def stopped_before(ending: str) -> Iterator[None]:
    """Inject and expect a failure before a directory is renamed to a path containing ``ending``."""
    original_rename = Folder._rename

    def rename_or_fail(source: Folder, target: Folder) -> None:
        if ending in target.location:
            raise InterruptedError
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "_rename", rename_or_fail)
        yield


@contextmanager
def checkpointed_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed within the context."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        with redirect_stdout(StringIO()) as plan:
            df.explain("formatted")
        plans.append(plan.getvalue())
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", explain_and_checkpoint)
        yield plans


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    assert result_df.dtypes == [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert_same_rows(
        result_df.collect(), (row.values() for row in expected.to_pylist())
    )


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
