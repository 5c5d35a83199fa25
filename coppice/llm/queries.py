"""Queries that apply the operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). Each function is also a subcommand of ``python -m
coppice.llm``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    transform,
)

from coppice.llm import defaults
from coppice.llm.decontamination import detect_contamination
from coppice.llm.exact_dedup import find_exact_duplicates
from coppice.llm.leak_search import ContaminationRule
from coppice.llm.line_dedup import RunThreshold, deduplicate_lines
from coppice.llm.minhash import MinHashConfig
from coppice.llm.near_dedup import find_near_duplicates
from coppice.llm.packing import pack_documents, transformer_costs
from coppice.llm.pii import detect_pii, fit_pii_model
from coppice.llm.pii_examples import generate_synthetic_examples
from coppice.llm.sequences import build_sequences
from coppice.llm.token_counts import count_tokens
from coppice.llm.token_records import (
    read_token_records,
    write_sequence_records,
    write_token_records,
)
from coppice.llm.tokenizer import load_tokenizer
from coppice.llm.toxicity import THRESHOLD, fit_toxicity, is_held_out, score_toxicity
from coppice.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from coppice.operators.frames import materialize
from coppice.sources.outputs import resolve_output_folder
from coppice.sources.tables import read_raw_table


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = defaults.SEQUENCE_LENGTHS,
    tokenizer: str = defaults.COUNTING_TOKENIZER,
) -> DataFrame:
    """Plan how to pack documents into training sequences of several lengths with little padding.

    Returns one row per document piece, with its position in a sequence.
    """
    docs = read_raw_table(spark, data_dir, "documents")
    return pack_documents(docs, load_tokenizer(tokenizer), transformer_costs(lengths))


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = defaults.SEQUENCE_LENGTHS,
    tokenizer: str = defaults.COUNTING_TOKENIZER,
    end_id: int = defaults.END_OF_TEXT_ID,
    pad_id: int = defaults.END_OF_TEXT_ID,
    records_dir: str | None = None,
) -> DataFrame:
    """Pack all documents and return the training sequences with their padded token ids.

    If ``records_dir`` is set, also write them there as binary records. It must be a new directory.
    """
    docs = read_raw_table(spark, data_dir, "documents")
    costs = transformer_costs(lengths)
    sequences_df = build_sequences(
        docs, load_tokenizer(tokenizer), costs, end_id, pad_id
    )
    if records_dir:
        sequences_df = materialize(sequences_df).frame
        write_sequence_records(sequences_df, records_dir)
    return sequences_df


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace, and select one to keep per group."""
    return find_exact_duplicates(
        read_raw_table(spark, data_dir, "documents"), index_dir
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document without exposing the values.

    ``spans`` lists all detections as ``kind:start:end``. The counts and ``base_sha256`` cover only
    spans that pass a format validation rule, so they do not change when the model is retrained.
    """
    model = fit_pii_model(generate_synthetic_examples(spark))
    pii_df = detect_pii(read_raw_table(spark, data_dir, "documents"), model)
    return pii_df.withColumn("base", expr("filter(spans, span -> span.proven)")).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{pii_type}'))) AS n_{pii_type}"
            )
            for pii_type in ("email", "ip", "card", "phone")
        ),
        sha2(_format_structs("base", "kind", "start", "end"), 256).alias("base_sha256"),
        _format_structs("spans", "kind", "start", "end").alias("spans"),
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item."""
    docs = read_raw_table(spark, data_dir, "documents")
    return detect_contamination(
        docs, read_raw_table(spark, data_dir, "benchmark"), rule
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer: str = defaults.COUNTING_TOKENIZER,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those exceeding ``limit`` tokens."""
    docs = read_raw_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, load_tokenizer(tokenizer))
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: MinHashConfig = MinHashConfig(shingle_words=2),
) -> DataFrame:
    """Group near-duplicate documents by word bigram overlap, and select one to keep per group."""
    return find_near_duplicates(
        read_raw_table(spark, data_dir, "documents"), similarity
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    length: RunThreshold = RunThreshold(),
    boilerplate_docs: int = defaults.BOILERPLATE_MIN_DOCS,
) -> DataFrame:
    """Remove duplicate runs of lines and boilerplate from documents, keeping first occurrences."""
    return deduplicate_lines(
        read_raw_table(spark, data_dir, "documents"), length, boilerplate_docs
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = defaults.RECORD_TOKENIZER,
    end_id: int = defaults.END_ID,
) -> DataFrame:
    """Write the token ids of all documents as binary records, and read them back to verify them.

    Returns each document's start offset, token count and token id checksum, as read from the files.
    """
    location = resolve_output_folder(spark, output_dir).location
    docs = read_raw_table(spark, data_dir, "documents")
    write_token_records(docs, load_tokenizer(tokenizer), location, end_id)
    records_df = read_token_records(spark, location)
    return records_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = defaults.ALLOWED_URLS,
    block: Sequence[str] = defaults.BLOCKED_URLS,
) -> DataFrame:
    """Allow or block each page, by rules like ``example.org/es/`` or else by its host's links."""
    rules = [UrlRule.parse(ALLOW, rule) for rule in allow]
    rules += [UrlRule.parse(BLOCK, rule) for rule in block]
    return classify_urls(read_raw_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and list its toxic sentences as ``start:end``.

    The 20% of labels marked ``held_out`` are excluded from training and reserved for evaluation.
    """
    docs = read_raw_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_raw_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_structs("offending", "start", "end").alias("offending"),
    )


def _format_structs(array_col: str, *fields: str) -> Column:
    """Format an array of structs with colons between fields and commas between elements."""
    formatted = transform(
        array_col, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return array_join(formatted, ",")
