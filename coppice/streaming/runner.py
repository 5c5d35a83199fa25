"""Streaming query lifecycle helpers and exactly-once sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coppice.session import configured, is_local_mode
from coppice.sources.folders import Folder
from coppice.sources.outputs import VersionedTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files read from each source per micro-batch.
        interval: Processing-time trigger interval, such as ``"1 minute"``, for a query that runs
            until stopped. If unset, the query processes all available data and terminates.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Sink:
    """A configured stream writer and a function that reads its output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def append_sink(folder: Folder, df: DataFrame) -> Sink:
    """Create a sink that appends ``df`` to ``FOLDER.parquet``.

    The file sink's metadata log prevents a replayed batch from being written twice.
    """
    table = Folder(folder.spark, f"{folder.location}.parquet")
    writer = (
        _checkpointed_writer(df, folder)
        .format("parquet")
        .option("path", table.create())
    )
    return Sink(writer, lambda: table.read(df.schema))


def upsert_sink(
    folder: Folder,
    updates: DataFrame,
    key_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    additive: bool = False,
) -> Sink:
    """Create a sink that upserts the changed rows of a streaming aggregation.

    The batch ID is used as the table version. ``transform`` is applied to each micro-batch before
    writing. If ``additive`` is true, new values are added to stored values instead of replacing them.
    """
    table = VersionedTable(folder, key_columns, sole_writer=True)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # Already written, but Spark stopped before committing it. Rerun it to update the state.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = transform(batch_df)
        if additive and table.versions():
            output_df = _add_stored_values(table.read(), output_df, key_columns)
        table.upsert(output_df, batch_id)

    def read_output() -> DataFrame:
        if not table.versions():
            return transform(folder.spark.createDataFrame([], updates.schema))
        return table.read()

    return Sink(
        _checkpointed_writer(updates, folder)
        .outputMode("update")
        .foreachBatch(write_batch),
        read_output,
    )


@contextmanager
def started(
    spark: SparkSession, pace: Pace, *sinks: Sink
) -> Iterator[list[StreamingQuery]]:
    """Run one query per sink concurrently, and stop them all when the context exits."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with ExitStack() as stack:
        queries = []
        # A streaming query copies the session config when it starts.
        with configured(spark, _state_store_config(spark)):
            for sink in sinks:
                queries.append(sink.writer.trigger(**trigger).start())
                stack.callback(queries[-1].stop)
        yield queries


def run_sinks(
    spark: SparkSession, pace: Pace, main_sink: Sink, *other_sinks: Sink
) -> DataFrame:
    """Run all sinks to completion and return the output of ``main_sink``. If one fails, all stop."""
    with started(spark, pace, main_sink, *other_sinks) as queries:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    return main_sink.read()


def await_available_input(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available files."""
    # The first call may return based on a file listing that started before the last file arrived.
    # The second call guarantees a fresh listing.
    query.processAllAvailable()
    query.processAllAvailable()


def _add_stored_values(
    stored: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return ``updates`` with the stored values for each key added to its non-key columns."""
    sums = (
        F.sum(name).alias(name) for name in updates.columns if name not in key_columns
    )
    return (
        updates.withColumn("_changes", lit(True))
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(*sums, F.max("_changes").alias("_changes"))
        .filter("_changes")
        .drop("_changes")
    )


def _checkpointed_writer(df: DataFrame, folder: Folder) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", (folder / "_checkpoint").location
    )


def _state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return config that keeps state on disk in RocksDB, unless the session overrides it."""
    conf = {
        key: value
        for key, value in _ROCKSDB_STATE_CONFIG.items()
        if not spark.conf.get(key, None)
    }
    if is_local_mode(spark):
        # Each partition opens its own RocksDB instance, and streaming never coalesces small partitions.
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS)),
            spark.sparkContext.defaultParallelism,
        )
        conf[_SHUFFLE_PARTITIONS] = str(num_partitions)
    return conf
