"""Assembly of token ids into training sequences according to a packing plan."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from coppice.llm import documents
from coppice.llm.batches import limit_arrow_batch_size
from coppice.llm.packing import pack_sequences
from coppice.llm.tokenizer import Tokenizer
from coppice.operators.frames import materialize


def build_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float],
    end_id: int,
    pad_id: int,
) -> DataFrame:
    """Tokenize each row of ``docs``, append ``end_id`` and pack the ids using ``pack_sequences``.

    Returns one row per sequence: ``sequence_id``, ``capacity``, ``n_tokens``, ``input_ids`` padded
    to capacity with ``pad_id``, and its ``pieces`` in order. Each piece records its ``doc_id``,
    ``token_start`` and ``n_tokens``, so a trainer can mask attention between pieces.

    A null or empty text becomes a single ``end_id``, and a text that exceeds the maximum length is
    split across sequences. Rows with null or duplicate ids are packed as separate documents. Empty
    input produces no sequences. Which pieces share a sequence depends on how ``docs`` is
    partitioned.
    """
    tokenized_df = _tokenize_documents(docs, tokenizer, end_id).withColumn(
        "row", monotonically_increasing_id()
    )
    tokenized_df = materialize(tokenized_df).frame
    plan = pack_sequences(
        tokenized_df.selectExpr("row AS doc_id", "size(ids) AS n_tokens"), costs
    )
    plan = materialize(plan.withColumnRenamed("doc_id", "row").drop("sequence_tokens"))

    max_length = max(costs)
    slices_sql = f"transform(sequence(1, size(ids), {max_length}), first -> slice(ids, first, {max_length}))"
    pieces_df = tokenized_df.selectExpr(
        "row", "doc_id", f"posexplode({slices_sql}) AS (piece, ids)"
    )
    piece_struct = expr(
        "struct(sequence_offset, struct(doc_id, token_start, n_tokens) AS piece, ids)"
    )
    padding = array_repeat(lit(pad_id), expr("int(capacity - n_tokens)"))
    return (
        pieces_df.join(plan.join_side, ["row", "piece"])
        .repartition("sequence_id")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            sort_array(collect_list(piece_struct)).alias("parts"),
        )
        .select(
            "sequence_id",
            "capacity",
            "n_tokens",
            concat(flatten("parts.ids"), padding).alias("input_ids"),
            col("parts.piece").alias("pieces"),
        )
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, doc_offsets = tokenizer.encode(batch["text"])
            ids_with_eos = pa.ListArray.from_arrays(
                (doc_offsets + np.arange(len(doc_offsets))).astype(np.int32),
                np.insert(token_ids.astype(np.int32), doc_offsets[1:], end_id),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(documents.doc_id(), documents.text())
    return texts_df.mapInArrow(encode_batches, "doc_id long, ids array<int>")
