"""Running aggregates over groups of any size, including the whole table."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from coppice.functions.search import find_floor_index
from coppice.functions.times import SECONDS_PER_DAY
from coppice.operators.frames import SizedFrame, materialize
from coppice.session import get_hot_key_threshold

_BUCKETS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_BUCKET = 20
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


class MergeableAggregate(NamedTuple):
    """An aggregate and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def with_running_aggregates(
    rows: DataFrame | SizedFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    descending: bool = False,
    strict: bool = False,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Replace each named column with its running aggregate per group, including the current row.

    A plain window would sort a whole group in one task. Instead, large groups are split into range
    buckets, and each bucket is offset by the totals of the preceding ones. The rows are shuffled
    once, for a window within each bucket. Rows that tie on ``order`` share a bucket, so end it with
    an ID as a tiebreaker.

    If ``strict``, ``order`` must be an integer followed by an ID, and the window excludes both the
    current row and rows that tie on the integer. ``rows`` is checkpointed unless it is already a
    ``SizedFrame``.
    """
    df = rows.frame if isinstance(rows, SizedFrame) else rows
    if not by:
        # Without grouping columns, group by a constant so that the joins below have a join key.
        rows = df.withColumn("_all", lit(0))
        by = ["_all"]
    checkpointed = rows if isinstance(rows, SizedFrame) else materialize(rows)
    direction = desc if descending else asc
    if strict:
        *order, row_id = order
        running_window = Window.orderBy(*map(direction, order)).rangeBetween(
            Window.unboundedPreceding, -1
        )
    else:
        running_window = Window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, 0
        )
    group_key = _to_sort_key(by)
    sort_key = _to_sort_key(order)

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg.aggregate(name).over(window) for name, agg in aggs.items()}

    is_small = checkpointed.rows <= get_hot_key_threshold(df.sparkSession)
    if is_small or not (boundaries := _cuts(checkpointed, group_key, sort_key)).rows:
        return checkpointed.frame.withColumns(
            aggregate_over(running_window.partitionBy(*by))
        ).drop("_all")

    # Both broadcast tables have at most a few rows per shuffle partition.
    bucketed = (
        checkpointed.frame.withColumn("_group", group_key)
        .join(broadcast(boundaries.frame), "_group", "left")
        .withColumn(
            "_part", find_floor_index(col("_cuts"), sort_key, boundaries.totals["most"])
        )
    )
    partition_keys = [*by, "_part"]
    if strict:
        # Rows that tie on a boundary get their own bucket. They do not depend on each other, so
        # they can be salted across partitions to avoid skew.
        is_on_boundary = get("_cuts", "_part").eqNullSafe(sort_key)
        bucket_id = 2 * col("_part") - is_on_boundary.cast("int")
        bucketed = bucketed.withColumns(
            {"_part": bucket_id, "_apart": when(is_on_boundary, F.hash(row_id))}
        )
        partition_keys.append("_apart")
    bucket_window = Window.partitionBy("_group").orderBy(direction("_part"))
    preceding_aggs = aggregate_over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.filter("_cuts IS NOT NULL")
        .groupBy("_group", "_part")
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggs.items()))
        .select(
            "_group",
            "_part",
            *(preceding_aggs[name].alias(f"_before_{name}") for name in aggs),
        )
    )
    local_aggs = aggregate_over(running_window.partitionBy(*partition_keys))
    totals = {
        name: aggs[name].combine(local_aggs[name], col(f"_before_{name}"))
        for name in aggs
    }
    return (
        bucketed.join(broadcast(bucket_offsets), ["_group", "_part"], "left")
        .withColumns(totals)
        .select(*df.columns)
    )


def with_row_index(
    rows: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 0-based row index within each group."""
    numbered = with_running_aggregates(
        rows.withColumn(name, lit(1)), by, order, **{name: SUM}
    )
    return numbered.withColumn(name, col(name) - 1)


def with_trailing_sums(
    rows: DataFrame,
    by: Sequence[str],
    time_column: str,
    row_id: str,
    days: int,
    value_columns: Sequence[str],
) -> DataFrame:
    """Replace ``value_columns`` with per-group sums over strictly earlier rows within ``days``.

    Each row emits an event that adds its values at its timestamp and an expiry event that subtracts
    them when they leave the window. One running sum over the earlier events then gives every row's
    result without a self-join. Other columns are preserved, but are null in expiry events.
    """
    epoch_micros = expr(f"({time_column} - {_EPOCH}) div {_ONE_MICROSECOND}")
    checkpointed = materialize(
        rows.withColumn(time_column, epoch_micros), end=F.max(time_column)
    )
    is_add_event = col("_adds")
    expiry = col(time_column) + days * SECONDS_PER_DAY * 10**6
    event_columns = {
        name: when(is_add_event, col(name)) for name in rows.drop(*by, row_id).columns
    }
    event_columns |= {
        name: event_columns[name].otherwise(-col(name)) for name in value_columns
    }
    event_columns[time_column] = event_columns[time_column].otherwise(expiry)
    events = (
        checkpointed.frame.withColumn("_adds", explode(lit([True, False])))
        .filter(is_add_event | (expiry < checkpointed.totals["end"]))
        .withColumns(event_columns)
    )
    totals = with_running_aggregates(
        replace(checkpointed, frame=events, rows=2 * checkpointed.rows),
        by,
        [time_column, row_id],
        strict=True,
        **dict.fromkeys(value_columns, SUM),
    )
    return (
        totals.filter(is_add_event)
        .withColumns({name: zeroifnull(name) for name in value_columns})
        .withColumn(time_column, expr(f"{_EPOCH} + {time_column} * {_ONE_MICROSECOND}"))
        .drop("_adds")
    )


def _cuts(checkpointed: SizedFrame, group_key: Column, sort_key: Column) -> SizedFrame:
    """Return ascending bucket boundaries for each ``_group`` that is too large for one task.

    The target bucket size is ``get_hot_key_threshold`` rows, increased if needed to keep only a few
    buckets per shuffle partition. The sample has a fixed number of rows per bucket and affects only
    partitioning, not the results.
    """
    spark = checkpointed.frame.sparkSession
    rows_per_partition = checkpointed.rows / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = max(
        get_hot_key_threshold(spark), rows_per_partition / _BUCKETS_PER_PARTITION
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_BUCKET / rows_per_bucket)
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy("_rank"))
    return materialize(
        checkpointed.frame.sample(fraction, seed=0)
        .select(group_key.alias("_group"), sort_key.alias("_rank"))
        .withColumn("_place", row_number)
        .filter(col("_place") % math.ceil(fraction * rows_per_bucket) == 0)
        .groupBy("_group")
        .agg(sort_array(collect_list("_rank")).alias("_cuts")),
        most=F.max(size("_cuts")),
    )


def _to_sort_key(columns: Sequence[Column | str]) -> Column:
    """Pack the columns into a single non-null struct."""
    fields = (col(column) if isinstance(column, str) else column for column in columns)
    return struct(*(field.alias(f"part_{i}") for i, field in enumerate(fields)))
