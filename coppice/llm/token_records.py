"""Write token ids as checksummed binary records and read them back with random access.

A folder contains shards in the ``record_format`` layout and a Parquet ``manifest`` table that
lists them. The manifest is written last, so its presence marks the folder as complete. Tasks access
the folder through ``pyarrow.fs``, so it can be on a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from coppice.llm import documents
from coppice.llm.batches import (
    MAX_BATCH_BYTES,
    limit_arrow_batch_size,
    offsets,
    split_batches,
)
from coppice.llm.record_format import (
    INDEX_ENTRY,
    CorruptRecordError,
    from_frame,
    encode_record,
)
from coppice.llm.tokenizer import Tokenizer
from coppice.operators.frames import materialize
from coppice.operators.running import SUM, with_running_aggregates
from coppice.session import configured
from coppice.sources.folders import Folder

_MANIFEST = "manifest"
_ENCODE_BATCH_BYTES = 24 * 2**20
_ENCODE_BATCH_ROWS = 2**16
_READ_BATCH_BYTES = 2**22

Records = Iterator[tuple[int | None, np.ndarray]]


def write_token_records(
    docs: DataFrame, tokenizer: Tokenizer, location: str, end_id: int
) -> DataFrame:
    """Write one record per row of ``docs`` to the new or empty folder ``location``.

    A record contains the token ids of the full text followed by ``end_id``; null and empty texts
    produce only ``end_id``. Ids use two bytes if the vocabulary allows, otherwise four. Each task
    writes one shard, and records are sorted across shards by ascending ``doc_id``, nulls last.
    Duplicate rows are preserved. An empty table produces no shards.

    Returns the manifest: ``shard``, ``n_records``, ``n_tokens`` and ``start``, the number of tokens
    in all preceding shards.
    """
    id_dtype = "<u2" if max(tokenizer.vocabulary_size, end_id + 1) <= 2**16 else "<u4"

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Records:
        for batch in split_batches(batches, _ENCODE_BATCH_BYTES, _ENCODE_BATCH_ROWS):
            ids, bounds = tokenizer.encode(batch["text"])
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), bounds, bounds[1:]
            ):
                yield doc_id, np.append(ids[start:end], end_id).astype(id_dtype)

    # Break ties on the source partition id so that duplicate rows are also spread across shards.
    sort_columns = ["doc", "origin"]
    shards = (
        docs.select(
            documents.doc_key(), documents.text(), spark_partition_id().alias("origin")
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("doc.doc_id", "text")
    )
    # Larger batches have a higher share of duplicate pre-tokens, which are only encoded once.
    with configured(docs.sparkSession, {MAX_BATCH_BYTES: str(_ENCODE_BATCH_BYTES)}):
        return _write_shards(shards, encode_documents, location)


def write_sequence_records(sequences: DataFrame, location: str) -> DataFrame:
    """Write one record per row of ``sequences.build_sequences``, like ``write_token_records``.

    ``sequence_id`` replaces ``doc_id``. Each record contains all ``input_ids``, including padding,
    stored in two bytes each if they fit.
    """

    def to_records(batches: Iterator[pa.RecordBatch]) -> Records:
        for batch in batches:
            for sequence_id, input_ids in zip(
                batch["sequence_id"].to_pylist(), batch["input_ids"]
            ):
                ids = input_ids.values.to_numpy()
                yield sequence_id, ids.astype(
                    "<u2" if ids.max(initial=0) < 2**16 else "<u4"
                )

    limit_arrow_batch_size(sequences.sparkSession)
    shards = sequences.select("sequence_id", "input_ids").repartitionByRange(
        "sequence_id"
    )
    return _write_shards(
        shards.sortWithinPartitions("sequence_id"), to_records, location
    )


def read_token_records(
    spark: SparkSession, location: str, seed: int | None = None
) -> DataFrame:
    """Read the records in a folder, verifying every checksum. Each task reads one shard.

    Returns ``doc_id``, ``start`` (the number of tokens in all preceding records), ``n_tokens`` and
    ``ids``, as little-endian unsigned 32-bit integers. If ``seed`` is given, each shard's records
    are read through its index in a deterministic random order.
    """
    folder = Folder(spark, location)
    if not (folder / _MANIFEST).exists():
        raise FileNotFoundError(f"{location} holds no complete set of token records")
    address = folder.create()
    manifest = (folder / _MANIFEST).read()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_row in batch.to_pylist():
                yield from _read_shard(address, manifest_row, seed)

    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), col("shard").cast("int")
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shards(
    shards: DataFrame,
    to_records: Callable[[Iterator[pa.RecordBatch]], Records],
    location: str,
) -> DataFrame:
    """Write each non-empty partition of ``shards``, then publish the manifest."""
    folder = Folder(shards.sparkSession, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    address = folder.create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = to_records(batches)
        if first := next(records, None):
            yield _write_shard(
                address, TaskContext.get().partitionId(), chain([first], records)
            )

    shard_stats = materialize(
        shards.mapInArrow(write_partition, "shard long, n_records long, n_tokens long")
    )
    totals = with_running_aggregates(
        shard_stats.frame.withColumn("start", col("n_tokens")), [], ["shard"], start=SUM
    )
    folder.publish(_MANIFEST, totals.withColumn("start", expr("start - n_tokens")))
    return (folder / _MANIFEST).read()


def _write_shard(address: str, shard: int, records: Records) -> pa.RecordBatch:
    """Write a shard and its index, and return its manifest row."""
    n_bytes = n_records = n_tokens = 0
    with _open_atomic_output(address, shard, "records") as out, _open_atomic_output(
        address, shard, "index"
    ) as index:
        for doc_id, ids in records:
            frame = encode_record(doc_id, ids)
            out.write(frame)
            index.write(
                np.array((n_bytes, len(frame), n_tokens), INDEX_ENTRY).tobytes()
            )
            n_bytes += len(frame)
            n_records += 1
            n_tokens += len(ids)
    return pa.record_batch(
        {"shard": [shard], "n_records": [n_records], "n_tokens": [n_tokens]}
    )


def _read_shard(
    address: str, manifest_row: dict, seed: int | None
) -> Iterator[pa.RecordBatch]:
    fs, path = _shard_path(address, manifest_row["shard"])
    with fs.open_input_stream(f"{path}.index") as index:
        entries = np.frombuffer(index.read(), INDEX_ENTRY)
    if len(entries) != manifest_row["n_records"]:
        raise CorruptRecordError(f"{path}.index lacks records that the manifest lists")
    if seed is not None:
        entries = np.random.default_rng([seed, manifest_row["shard"]]).permutation(
            entries
        )

    batch_ids = offsets(entries["size"])[:-1] // _READ_BATCH_BYTES
    with fs.open_input_file(f"{path}.records") as records_file:
        for batch_entries in np.split(entries, np.flatnonzero(np.diff(batch_ids)) + 1):
            frames = (
                records_file.read_at(size, offset)
                for offset, size, _ in batch_entries.tolist()
            )
            doc_ids, sequences = zip(*map(from_frame, frames))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": batch_entries["start"] + manifest_row["start"],
                    "n_tokens": [len(ids) for ids in sequences],
                    "ids": [ids.astype("<u4").tobytes() for ids in sequences],
                }
            )


def _shard_path(address: str, shard: int) -> tuple[FileSystem, str]:
    fs, folder = FileSystem.from_uri(quote(address, safe="/:@"))
    return fs, f"{folder}/part-{shard:06}"


@contextmanager
def _open_atomic_output(
    address: str, shard: int, suffix: str
) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it on success. A retried task rewrites the same bytes."""
    fs, path = _shard_path(address, shard)
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    with fs.open_output_stream(temp_path, buffer_size=2**20) as out:
        yield out
    fs.move(temp_path, f"{path}.{suffix}")
