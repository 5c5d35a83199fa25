"""Helpers for tasks that process Arrow record batches of text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default is tens of megabytes, and a task holds several off-heap copies of each batch.
    The config is not restored, because it is read at execution time, not when the plan is built.
    """
    if spark.conf.get(MAX_BATCH_BYTES, None) is None:
        spark.conf.set(MAX_BATCH_BYTES, "4m")


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**19, max_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound memory usage.

    A text larger than ``max_bytes`` is yielded as a single-row batch.
    """
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
                - 1
                - start
            )
            num_rows = int(min(max(rows_within_limit, 1), max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_group_ids(group_offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group offsets."""
    return np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets))


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by ``row_indices``."""
    list_offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), values)
