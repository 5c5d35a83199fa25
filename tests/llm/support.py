"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc key bytes count lines deleted kept root score spans n_tokens n_items bucket shard "
    "start judgement host a.b"
).split()


def random_words(rng: random.Random, count: int) -> list[str]:
    letters = "abcdefghiklmnoprstuéü"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank, long and unusual texts with null, duplicate and extreme IDs."""
    rng = random.Random(1)
    duplicate_text = "\n".join(random_text(rng, 8) for _ in range(4))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "İstanbul ΟΔΟΣ Straße e\u0301 😀 漢字かな \x00 \u00a0\u2003 end\u0085"),
        (905, "\n".join(random_text(rng, 12) + "." for _ in range(9000))),
        (906, "x" * 30_000),
        (907, duplicate_text),
        (907, duplicate_text),
        (908, random_text(rng, 30)),
        (908, random_text(rng, 31)),
        (None, random_text(rng, 20)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "the least id"),
        (2**63 - 1, "the greatest id"),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    data = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    for name in sorted(set(CONFLICTING_COLUMNS) - set(columns)):
        data = data.append_column(name, pa.array([name] * data.num_rows, pa.string()))
    return spark.createDataFrame(data).repartition(3)


def make_corpus_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def bag(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
