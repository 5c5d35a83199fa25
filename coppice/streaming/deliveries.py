"""Deduplication of redelivered records in a stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how far apart the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state, so
    a frequently redelivered row would overload that task. Each Arrow batch is therefore
    deduplicated before the shuffle. Select only the required columns first to keep this cheap.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_indices = pc.index_in(pc.unique(batch[key]), value_set=batch[key])
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def aggregate_deliveries_by_key(df: DataFrame, key: str) -> DataFrame:
    """Emit one update per ``key`` in each micro-batch, with ``is_first`` marking its first batch.

    Intended for update-mode sinks. Partial aggregation combines duplicates before the shuffle, so
    no data leaves the JVM. A batch is identified by its timestamp, which is stable across retries.
    """
    value_struct = struct(*(name for name in df.columns if name != key))
    return (
        df.withColumn("_batch", current_timestamp())
        .groupBy(key)
        .agg(
            first(value_struct).alias("row"),
            (F.min("_batch") == F.max("_batch")).alias("is_first"),
        )
        .select(key, "row.*", "is_first")
    )
