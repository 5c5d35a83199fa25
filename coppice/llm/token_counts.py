"""Count tokens without encoding whole documents.

A document's token count is the sum, over its distinct pre-tokens, of frequency times piece count.
Piece counts are therefore computed once per distinct pre-token in the corpus and joined to those
frequencies. Common pre-tokens would be hot keys in that join, so they are broadcast to every task
instead; only the rare ones are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    octet_length,
)

from coppice.llm import documents
from coppice.llm.batches import (
    limit_arrow_batch_size,
    build_list_array,
    offsets_to_group_ids,
    split_batches,
)
from coppice.llm.tokenizer import Tokenizer
from coppice.operators.frames import materialize
from coppice.operators.joins import salted_join

_SLICE_BYTES = 5 * 2**20
_SLICE_ROWS = 2**16
_SAMPLED_DOCUMENTS = 30_000
_MAX_COMMON_PRETOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, max_common: int = 400_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    ``max_common`` limits the number of broadcast pre-tokens and does not affect the result.
    Rows are counted independently, so null and duplicate ids are preserved. Null and empty texts
    have zero tokens, and long texts are never truncated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(documents.doc_id(), documents.text())
    common_pretokens = _with_piece_counts(
        _find_common_pretokens(texts, tokenizer, max_common), tokenizer
    ).toArrow()
    doc_counts = _count_pretokens(texts, tokenizer, common_pretokens).withColumn(
        "row", monotonically_increasing_id()
    )
    doc_counts = materialize(doc_counts).frame

    rare_pretokens = doc_counts.select("row", inline(arrays_zip("pretoken", "uses")))
    vocabulary = materialize(
        _with_piece_counts(rare_pretokens.select("pretoken").distinct(), tokenizer)
    ).frame
    rare_token_counts = (
        salted_join(rare_pretokens, vocabulary, ["pretoken"], "inner")
        .groupBy("row")
        .agg(F.sum(col("uses") * col("pieces")).alias("rare_tokens"))
    )
    return doc_counts.join(rare_token_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + zeroifnull(rare_tokens) AS n_tokens"
    )


def _find_common_pretokens(
    texts: DataFrame, tokenizer: Tokenizer, limit: int
) -> DataFrame:
    """Return up to ``limit`` of the most frequent short pre-tokens in a sample of the texts."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
            pretokens, _ = tokenizer.pretokens(batch["text"])
            values, counts = pretokens.value_counts().flatten()
            yield pa.record_batch(
                {"pretoken": values.cast(pa.string()), "uses": counts}
            )

    fraction = min(1.0, _SAMPLED_DOCUMENTS / max(texts.count(), 1))
    return (
        texts.sample(fraction, seed=0)
        .mapInArrow(count_occurrences, "pretoken string, uses long")
        .filter(octet_length("pretoken") <= _MAX_COMMON_PRETOKEN_BYTES)
        .groupBy("pretoken")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .orderBy(desc("uses"))
        .limit(limit)
        .select("pretoken")
    )


def _with_piece_counts(pretokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["pretoken"].to_numpy(zero_copy_only=False)
            piece_counts = pa.array(
                [len(tokenizer.ids(word)) for word in words], pa.int64()
            )
            yield batch.append_column("pieces", piece_counts)

    return pretokens.mapInArrow(count_pieces, "pretoken string, pieces long")


def _count_pretokens(
    texts: DataFrame, tokenizer: Tokenizer, common_pretokens: pa.Table
) -> DataFrame:
    """Return each text's token count from common pre-tokens and its rare pre-token frequencies."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
            pretokens, bounds = tokenizer.pretokens(batch["text"])
            pretokens = pretokens.dictionary_encode()
            dictionary = pretokens.dictionary.cast(pa.string())
            pair_keys = (
                offsets_to_group_ids(bounds) << 32 | pretokens.indices.to_numpy()
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            row_idx = pair_keys >> 32
            pretoken_idx = pair_keys & 0xFFFFFFFF

            piece_lookup = common_pretokens["pieces"].take(
                pc.index_in(dictionary, common_pretokens["pretoken"])
            )
            piece_counts = piece_lookup.fill_null(-1).to_numpy()[pretoken_idx]
            is_rare = piece_counts < 0
            common_token_counts = np.bincount(
                row_idx, np.where(is_rare, 0, counts * piece_counts), batch.num_rows
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "common_tokens": common_token_counts.astype(np.int64),
                    "pretoken": build_list_array(
                        dictionary.take(pretoken_idx[is_rare]),
                        row_idx[is_rare],
                        batch.num_rows,
                    ),
                    "uses": build_list_array(
                        counts[is_rare], row_idx[is_rare], batch.num_rows
                    ),
                }
            )

    return texts.mapInArrow(
        count_batches,
        "doc_id long, n_bytes long, common_tokens long, pretoken array<string>, uses array<long>",
    )
