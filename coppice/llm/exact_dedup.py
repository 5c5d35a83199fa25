"""Exact deduplication, with duplicate groups stored in an extendible hash index on shared storage.

Texts are grouped by both hash key and bytes, so hash collisions cannot affect the result. The index
stores one entry per distinct text and chains entries with the same key. A text with a unique key
needs no comparison, so its bytes are not stored. The implementation uses only DataFrame
operations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    replace,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from coppice.llm import documents
from coppice.llm.hash_directory import HashDirectory
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join, salted_join
from coppice.sources.outputs import resolve_output_folder


def find_exact_duplicates(
    docs_df: DataFrame,
    index_dir: str | None = None,
    bucket_capacity: int = 4096,
    key_bits: int = 62,
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Each group keeps the longest original text, with ties broken by smallest ``doc_id``, nulls
    last. Null, empty and blank texts form one group. Texts are compared in full.

    Returns one row per row of ``docs_df``: ``doc_id``, the retained document's ``keep_id``,
    ``group_size`` in rows, ``kept`` and ``text_sha256`` of the compared bytes. Rows with the same
    id and text as the retained row are also ``kept``. The ``directory`` and ``buckets`` tables are
    written to ``index_dir``, which defaults to a new folder under the shared output folder. Each
    bucket holds at most ``bucket_capacity`` keys.
    """
    if not 1 <= key_bits <= 62 or bucket_capacity < 1:
        raise ValueError("keys take 1 to 62 bits, and a bucket must hold at least one")
    index_folder = resolve_output_folder(docs_df.sparkSession, index_dir)
    negated_length = (-length(documents.text())).alias("shortness")
    keyed_df = docs_df.select(
        documents.doc_id(),
        struct(negated_length, documents.doc_key()).alias("rank"),
        _remove_whitespace(documents.text()).cast("binary").alias("bytes"),
    ).withColumn("key", shiftrightunsigned(xxhash64("bytes"), 64 - key_bits))

    key_counts = materialize(keyed_df.groupBy("key").count())
    directory = HashDirectory.grow(key_counts, key_bits, bucket_capacity)
    duplicate_keys = materialize(key_counts.frame.filter("count > 1"))
    hashed_df = materialize(
        lookup_join(keyed_df, duplicate_keys, ["key"]).select(
            "doc_id",
            "rank",
            "key",
            sha2("bytes", 256).alias("text_sha256"),
            when(col("count").isNotNull(), col("bytes")).alias("bytes"),
        )
    ).frame

    index_folder.publish("buckets", _build_bucket_entries(hashed_df, directory))
    index_folder.publish("directory", directory.slots.frame)
    entries_df = (index_folder / "buckets").read()

    chains_df = entries_df.filter("bytes IS NOT NULL").select(
        "key", "bytes", "keeper", "group_size"
    )
    shared_key_df = salted_join(
        hashed_df.filter("bytes IS NOT NULL"), chains_df, ["key", "bytes"]
    )
    unique_key_df = entries_df.filter("bytes IS NULL").withColumn("rank", col("keeper"))
    output_exprs = (
        "rank.doc.doc_id",
        "keeper.doc.doc_id AS keep_id",
        "group_size",
        "rank = keeper AS kept",
        "text_sha256",
    )
    return shared_key_df.selectExpr(*output_exprs).union(
        unique_key_df.selectExpr(*output_exprs)
    )


def _build_bucket_entries(hashed_df: DataFrame, directory: HashDirectory) -> DataFrame:
    """Build one index entry per distinct text, range-partitioned by bucket.

    Duplicates are aggregated before repartitioning, so large groups do not skew the partitions.
    """
    entries_df = hashed_df.groupBy("key", "bytes", "text_sha256").agg(
        F.min("rank").alias("keeper"), count("*").alias("group_size")
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("bytes")
    return (
        directory.locate(entries_df)
        .repartitionByRange("bucket")
        .withColumn("link", row_number().over(chain_window))
    )


def _remove_whitespace(text: Column) -> Column:
    # Literal replacement works on UTF-8 bytes, whereas a regex would decode every string first.
    for char in documents.WHITESPACE:
        text = replace(text, lit(char))
    return text
