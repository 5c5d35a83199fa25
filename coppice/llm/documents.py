"""The document schema and key shared by all operators.

A document table has an integer ``doc_id`` and a ``text``. All other columns are ignored, regardless
of name. Null text is treated as empty. Ids may be null or non-unique: a document is keyed by both
its id and its text, so rows that match on both are *duplicates* of one document and get the same
result. Documents are ordered by ``doc_id``, nulls last.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, translate, xxhash64

from coppice.operators.frames import SizedFrame

WHITESPACE = " \t\n\x0b\x0c\r"

DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce("text", lit("")).alias("text")


def doc_key() -> Column:
    """Build ``doc``, the non-null composite key used to identify and sort documents."""
    is_id_null = col("doc_id").isNull().alias("unnamed")
    key_struct = struct(is_id_null, doc_id(), xxhash64(text()).alias("text_hash"))
    return key_struct.cast(DOC_KEY_TYPE).alias("doc")


def join_doc_attributes(docs_df: DataFrame, attributes: SizedFrame) -> DataFrame:
    """Left join ``docs_df`` to ``attributes``, which has at most one row per ``doc``.

    The columns of ``docs_df`` are nested in the struct ``row`` to avoid name collisions. The text
    is not shuffled unless ``attributes`` is too large to broadcast.
    """
    return docs_df.select(struct("*").alias("row"), doc_key()).join(
        attributes.join_side, "doc", "left"
    )


def ascii_lower(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)
