"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType, VariantType

from coppice.functions.paths import quoted
from coppice.operators.frames import SizedFrame, materialize
from coppice.session import configured, get_hot_key_threshold, get_shared_folder

# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 100


def lookup_join(
    df: DataFrame,
    lookup: SizedFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    If its measured size is small enough, ``lookup`` is broadcast to avoid shuffling ``df``.
    Otherwise both sides are shuffled, with each hot key salted across as many tasks as it needs.

    Hot keys are detected by sampling ``df``. If it is expensive to compute or is a stream, pass a
    table with a similar key distribution as ``keys_like``. Without one, a stream is not salted.
    """
    if lookup.fits_broadcast:
        return df.join(lookup.join_side, list(on), how)
    return salted_join(df, lookup.frame, on, how, keys_like)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Sort-merge join with hot keys salted. Like ``lookup_join``, but never broadcasts ``lookup``."""
    on = list(on)
    sample_source = df if keys_like is None else keys_like
    if (
        sample_source.isStreaming
        or not (hot_keys := find_hot_keys(sample_source, on)).rows
    ):
        return _sort_merge_join(df, lookup, on, how)

    # Duplicate rows have the same hash, so only their source partition ID can spread them out.
    partition_id_cols = [] if df.isStreaming else [spark_partition_id()]
    salted = with_salt_count(df, hot_keys.frame, on, "_salt").withColumn(
        "_salt",
        pmod(xxhash64(*_hashable_columns(df), *partition_id_cols), col("_salt")),
    )
    replicated = with_salt_count(lookup, hot_keys.frame, on, "_salt").withColumn(
        "_salt", expr("explode(sequence(0, _salt - 1))")
    )
    return _sort_merge_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` (one per ``key``) whose key does not occur in ``other``.

    This is written as an outer join because Spark would push an anti join below the upstream
    deduplication of ``df``, sending all duplicates of a key to one task.
    """
    existing_keys = other.select(key).distinct().withColumn("_present", lit(True))
    return (
        df.join(existing_keys, key, "left")
        .filter("_present IS NULL")
        .select(*df.columns)
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> SizedFrame:
    """Return the ``key_hash`` and number of ``salts`` for each key too frequent for one task.

    Frequencies are estimated from a sample. They only affect partitioning, never the join result.
    """
    rows_per_salt = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    return materialize(
        df.select(xxhash64(*on).alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .agg(ceil(count("*") / (fraction * rows_per_salt)).alias("salts"))
        .filter("salts > 1")
        .orderBy(desc("salts"), "key_hash")
        .limit(MAX_HOT_KEYS)
    )


def with_salt_count(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add the salt count for each row's key. ``hot_keys`` has at most ``MAX_HOT_KEYS`` rows."""
    salt_counts = hot_keys.select(
        col("key_hash").alias("_key_hash"), col("salts").alias(name)
    )
    return (
        df.withColumn("_key_hash", xxhash64(*on))
        .join(broadcast(salt_counts), "_key_hash", "left")
        .withColumn(name, coalesce(name, lit(1)))
        .drop("_key_hash")
    )


def _sort_merge_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Sort-merge join. For a stream, shuffle and sort ``lookup`` once, not per micro-batch."""
    if df.isStreaming:
        # A checkpoint only preserves partitioning and sort order when AQE is disabled.
        with configured(lookup.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            get_shared_folder(lookup.sparkSession)
            lookup = lookup.repartition(*on).sortWithinPartitions(*on).checkpoint()
    return df.join(lookup.hint("merge"), on, how)


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns to hash for a row's salt, keeping it deterministic across retries."""
    return [quoted(field.name) for field in df.schema if _is_hashable(field.dataType)]


def _is_hashable(data_type: DataType) -> bool:
    match data_type:
        case StructType(fields=fields):
            return all(_is_hashable(field.dataType) for field in fields)
        case ArrayType(elementType=element_type):
            return _is_hashable(element_type)
        case _:
            return isinstance(data_type, AtomicType) and not isinstance(
                data_type, VariantType
            )
