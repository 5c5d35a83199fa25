"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last returns the retained rows and preserves the columns of ``docs``. Null and
empty texts pass through all stages and are packed as a single EOS token. See
``coppice.llm.documents`` for how null and duplicate IDs are handled. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from coppice.llm import defaults
from coppice.llm.decontamination import remove_contaminated
from coppice.llm.line_dedup import remove_repeated_runs
from coppice.llm.near_dedup import remove_near_duplicates
from coppice.llm.packing import pack_documents, transformer_costs
from coppice.llm.tokenizer import load_tokenizer
from coppice.llm.toxicity import fit_toxicity, is_held_out, remove_toxic
from coppice.sources.outputs import resolve_output_folder
from coppice.sources.tables import read_raw_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    labels = read_raw_table(spark, sf_dir, "labels").filter(~is_held_out())
    return remove_toxic(
        docs, fit_toxicity(read_raw_table(spark, sf_dir, "documents"), labels)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and boilerplate, and drop documents that become empty."""
    return remove_repeated_runs(docs, boilerplate_docs=defaults.BOILERPLATE_MIN_DOCS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% overlap of five-word shingles)."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences and return one row per document chunk."""
    tokenizer = load_tokenizer(defaults.COUNTING_TOKENIZER)
    return pack_documents(docs, tokenizer, transformer_costs(defaults.SEQUENCE_LENGTHS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Each output is written atomically to ``output_dir`` under its stage name, so an interrupted run
    resumes after the last completed stage when given the same directory.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (folder / name).exists():
            folder.publish(name, stage(spark, docs, sf_dir))
        docs = (folder / name).read()
    return docs
