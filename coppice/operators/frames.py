"""Checkpointed DataFrames with size statistics, and small literal tables."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, from_json, inline, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from coppice.functions.paths import quoted
from coppice.session import get_max_broadcast_bytes, get_shared_folder

_BYTES_PER_ROW = 16
_MIN_BYTES_PER_TASK = 2**21


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with a measured upper bound on its size, used to choose a join strategy.

    Spark's own estimates are unreliable after joins and aggregations, so nothing that grows with
    the data is broadcast until it has been measured.

    Attributes:
        frame: The underlying DataFrame.
        rows: Upper bound on the row count.
        column_bytes: Estimated bytes per column, keyed by the column name at measurement time.
        totals: Aggregates collected during measurement, keyed by name.
    """

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    totals: Mapping[str, Any]

    @property
    def size(self) -> int:
        return self.rows * _BYTES_PER_ROW + sum(self.column_bytes.values())

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_max_broadcast_bytes(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame hinted for a non-skewed join: broadcast if it fits, else sort-merge."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def select(self, *columns: str) -> Self:
        """Select a subset of the measured columns and reduce the size bound accordingly."""
        selected_bytes = {name: self.column_bytes[name] for name in columns}
        return replace(
            self, frame=self.frame.select(*columns), column_bytes=selected_bytes
        )

    def renamed(self, *columns: str) -> Self:
        """Rename the columns by position, keeping the size bound."""
        return self.derive(self.frame.toDF(*columns))

    def derive(self, df: DataFrame) -> Self:
        """Reuse this size bound for ``df``, which must have no more rows and be no wider."""
        return replace(self, frame=df)


def materialize(frame: DataFrame, **totals: Column) -> SizedFrame:
    """Checkpoint ``frame`` to the shared folder so that it survives executor loss.

    Its size and the ``totals`` aggregates are computed in the same pass. An over-partitioned result
    is coalesced based on its size, down to a minimum of one partition per core.
    """
    get_shared_folder(frame.sparkSession)
    widths = (
        _estimate_bytes_sql(quoted(field.name), field.dataType)
        for field in frame.schema
    )
    sizes_sql = ", ".join(f"zeroifnull(sum({width}))" for width in widths)
    observation = Observation()
    checkpoint = frame.observe(
        observation,
        count("*").alias("_rows"),
        expr(f"array({sizes_sql})").alias("_bytes"),
        *(total.alias(name) for name, total in totals.items()),
    ).checkpoint()
    metrics = observation.get
    sized = SizedFrame(
        checkpoint,
        metrics.pop("_rows"),
        dict(zip(frame.columns, metrics.pop("_bytes"))),
        metrics,
    )
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return sized.derive(
        checkpoint.coalesce(max(cores, sized.size // _MIN_BYTES_PER_TASK))
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(inline(literal_structs(rows, schema)))


def literal_structs(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Convert a few rows to a literal array of structs, ignoring keys not in ``schema``."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    return from_json(
        lit(rows_json), ArrayType(DataType.fromDDL(schema)), {"mode": "FAILFAST"}
    )


def _estimate_bytes_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return f"16 + coalesce(octet_length({value}), 0)"
        case StructType(fields=fields):
            field_sizes = (
                _estimate_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType)
                for field in fields
            )
            return " + ".join(("16", *field_sizes))
        case ArrayType(elementType=StringType()):
            string_bytes = f"octet_length(concat_ws('', {value}))"
            return f"24 + {string_bytes} + 16 * coalesce(array_size({value}), 0)"
        case ArrayType(elementType=NumericType()):
            return f"24 + 8 * coalesce(array_size({value}), 0)"
        case ArrayType(elementType=element_type):
            total = f"aggregate({value}, 0L, (total, item) -> total + {_estimate_bytes_sql('item', element_type)})"
            return f"24 + coalesce({total}, 0)"
        case MapType() | VariantType():
            return f"24 + 4 * coalesce(octet_length(to_json({value})), 0)"
        case _:
            return "8"
