"""Test line deduplication against a brute-force comparison of all pairs of line positions."""

import random
from itertools import combinations, takewhile

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from coppice.llm import queries
from coppice.llm.line_dedup import RunThreshold, deduplicate_lines, remove_repeated_runs
from tests.llm.support import (
    bag,
    make_corpus_df,
    edge_case_documents,
    physical_plan,
    random_text,
)


def brute_force_line_dedup(texts, length):
    """Remove later occurrences of runs that meet the length threshold. Assumes no blank lines."""
    docs = [text.split("\n") for text in texts]
    positions = [
        (doc, pos) for doc, lines in enumerate(docs) for pos in range(len(lines))
    ]
    deleted = set()
    for (doc, pos), (later_doc, later_pos) in combinations(positions, 2):
        pairs = zip(docs[doc][pos:], docs[later_doc][later_pos:])
        run = [line for line, _ in takewhile(lambda pair: pair[0] == pair[1], pairs)]
        if (
            len(run) >= length.min_lines
            or len(" ".join(run).split()) >= length.min_words
        ):
            deleted.update(
                (later_doc, later_pos + offset) for offset in range(len(run))
            )
    for doc, lines in enumerate(docs):
        retained = [line for pos, line in enumerate(lines) if (doc, pos) not in deleted]
        yield doc, "\n".join(retained), len(lines), len(lines) - len(retained)


def repetitive_texts():
    rng = random.Random(7)
    lines = [random_text(rng, size) for size in (1, 2, 3, 5, 8, 20, 25, 30, 49, 50)]
    return ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(70)]


@pytest.mark.parametrize(
    "length", [RunThreshold(1, 9), RunThreshold(2, 30), RunThreshold(4, 70)], ids=str
)
def test_removes_all_duplicate_runs_meeting_threshold(spark, length):
    texts = repetitive_texts()
    deduped_df = deduplicate_lines(make_corpus_df(spark, enumerate(texts)), length)
    assert bag(deduped_df) == bag(brute_force_line_dedup(texts, length))


@pytest.mark.usefixtures("either_size")
def test_deduplicates_shared_boilerplate_without_python_udfs(spark):
    texts = [f"{text}\nhome\nabout\ncontact" for text in repetitive_texts()]
    deduped_df = deduplicate_lines(make_corpus_df(spark, enumerate(texts)))
    assert bag(deduped_df) == bag(brute_force_line_dedup(texts, RunThreshold()))
    assert "Python" not in physical_plan(deduped_df)


@pytest.mark.usefixtures("either_size")
def test_deduplicates_short_lines_with_high_document_frequency(spark, tmp_path):
    # "menu" is in ten documents. "thanks" occurs more often, but only in nine.
    bodies = [(i, f"a{i}\nthanks\nb{i}\nthanks") for i in (*range(9), 8)]
    rows = [(i, f" menu\n{body}") for i, body in bodies] + [(None, "menu\nmenu")]
    expected = [rows[0], *bodies[1:]]
    docs_df = make_corpus_df(spark, rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    deduped_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert bag(deduped_df.select("doc_id", "text")) == bag([*expected, (None, "")])
    retained_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert bag(retained_df.select("doc_id", "text")) == bag(expected)


def test_run_matching_ignores_blank_lines_and_surrounding_whitespace(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "own\n\n a\r\n\nb\t\n \nc\n\nend\n"),
        (3, "\n\n\n"),
        (4, "\n\n\n"),
    ]
    deduped_df = deduplicate_lines(make_corpus_df(spark, rows)).select("doc_id", "text")
    assert bag(deduped_df) == bag([rows[0], (2, "own\n\n\nend\n"), *rows[2:]])


def test_edge_cases_are_unchanged_except_null_id_duplicate(spark):
    rows = edge_case_documents()
    duplicate_row = (None, dict(rows)[907])
    deduped_df = deduplicate_lines(make_corpus_df(spark, rows)).select("doc_id", "text")
    assert bag(deduped_df) == bag(
        (None, "") if row == duplicate_row else row for row in rows
    )


def test_collapses_long_run_of_identical_lines(spark):
    deduped_df = deduplicate_lines(
        make_corpus_df(spark, [(1, "\n".join(["again"] * 50_000))])
    )
    assert bag(deduped_df) == bag([(1, "again", 50_000, 49_999)])


def test_drops_emptied_documents_and_recomputes_lengths(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\ndé"), (4, None), (5, "")]
    docs_df = make_corpus_df(spark, rows).withColumn("n_chars", lit(99).cast("long"))
    retained_df = remove_repeated_runs(docs_df)
    assert retained_df.dtypes == docs_df.dtypes
    assert bag(retained_df.select("doc_id", "text", "n_chars", "deleted")) == bag(
        (*row, "deleted")
        for row in [(1, "a\nb\nc", 99), (3, "dé", 2), (4, None, 99), (5, "", 99)]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus_df(spark, [])).collect() == []
