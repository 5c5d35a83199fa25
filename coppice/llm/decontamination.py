"""Detect documents that contain benchmark items, to prevent test set leakage.

Every item-sized window of every document gets a SimHash fingerprint. A multi-index finds all items
within a Hamming radius of it, and these candidates are verified by exact weighted shingle matching.
The benchmark is sent to the tasks one bounded-size block at a time, so the search shuffles no text.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from coppice.llm import documents
from coppice.llm.batches import limit_arrow_batch_size, split_batches
from coppice.llm.leak_search import ContaminationRule, ContaminationIndex
from coppice.operators.frames import SizedFrame, materialize

BLOCK_BYTES = 2**20


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Check each document's full text against all ``benchmark_df`` items (``item_id``, ``text``).

    Returns one row per row of ``docs_df``: ``doc_id``, ``contaminated``, the number of matched items
    ``n_items``, and the ``item_id`` and ``similarity`` of the best match, with ties broken by
    smallest id. A clean document has a null ``item_id`` and similarity 0. Null and empty texts are
    clean, and null and empty items match nothing. Duplicate documents get the same result, and
    duplicate items count once. The corpus is scanned once per ``block_bytes`` of benchmark text.
    """
    return documents.join_doc_attributes(
        docs_df, _find_benchmark_matches(docs_df, benchmark_df, rule, block_bytes)
    ).selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "closest.item_id",
        "zeroifnull(closest.similarity) AS similarity",
    )


def remove_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``detect_contamination`` does not flag."""
    joined_df = documents.join_doc_attributes(
        docs_df, _find_benchmark_matches(docs_df, benchmark_df, rule, block_bytes)
    )
    return joined_df.filter("n_items IS NULL").select("row.*")


def _find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule,
    block_bytes: int,
) -> SizedFrame:
    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(documents.doc_key(), documents.text())
    items_df = benchmark_df.select(col("item_id").cast("long"), documents.text())
    distinct_items = materialize(items_df.distinct())
    num_blocks = max(1, math.ceil(distinct_items.column_bytes["text"] / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    match_dfs = (
        materialize(
            _search_benchmark_block(
                texts_df, distinct_items.frame.filter(block_id == i).toArrow(), rule
            )
        ).frame
        for i in range(num_blocks)
    )
    sort_key = expr("struct(-similarity, item_id IS NULL, item_id, similarity)")
    return materialize(
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc", "item_id")
        .agg(F.max("similarity").alias("similarity"))
        .groupBy("doc")
        .agg(count("*").alias("n_items"), F.min(sort_key).alias("closest"))
    )


def _search_benchmark_block(
    texts_df: DataFrame, items: pa.Table, rule: ContaminationRule
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ContaminationIndex(items["text"].to_pylist(), rule)
        for batch in split_batches(batches):
            if matches := index.leaks(batch["text"].to_pylist()):
                doc_indices, item_indices = map(list, zip(*matches))
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(doc_indices),
                        "item_id": items["item_id"].take(item_indices).combine_chunks(),
                        "similarity": list(matches.values()),
                    }
                )

    schema = f"doc {documents.DOC_KEY_TYPE}, item_id long, similarity double"
    return texts_df.mapInArrow(search_partition, schema)
