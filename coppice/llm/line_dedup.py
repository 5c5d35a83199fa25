"""Deduplicate runs of consecutive lines across a corpus using winnowing.

A *window* is the shortest run starting at a given line that meets the length threshold. Winnowing
(Schleimer et al., 2003) selects the line with the minimum hash in each window as a fingerprint, so
identical qualifying runs are guaranteed to share one. Only fingerprints are joined. Each duplicate
fingerprint is extended in both directions over the surrounding lines, and the overlapping
extensions that match cover the full duplicate run.

Extensions are matched with a group-by. This compares each occurrence with all earlier ones, not
just the fingerprint's first, without generating pairs. Only DataFrame operations are used.

*Boilerplate*, such as a navigation line, is too short to qualify as a run. It is detected from the
exact document frequency of each short line.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    crc32,
    explode,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from coppice.llm import documents
from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join, salted_join


@dataclass(frozen=True)
class RunThreshold:
    """The minimum run length for deduplication: ``min_lines`` lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("a run has at least one line and one word")


def deduplicate_lines(
    docs: DataFrame,
    length: RunThreshold = RunThreshold(),
    boilerplate_docs: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_deleted`` for each input row.

    A line is deleted if it belongs to a run that meets the ``length`` threshold and also starts
    earlier in the same document or in an earlier one, so the first occurrence of every line is
    kept. Lines are split on line feeds, trimmed and compared by a 96-bit hash. Blank lines neither
    count towards a run nor break it, and are deleted if they fall inside a deleted run.

    If ``boilerplate_docs`` is set, lines that appear in at least that many documents are also
    reduced to their first occurrence, regardless of length.

    Texts with no deletions are returned unchanged, including nulls, which count as one blank line.
    Duplicate rows are treated as one document and are not deduplicated against each other.
    """
    return _apply_line_deletions(docs, length, boilerplate_docs).selectExpr(
        "doc.doc_id",
        "text",
        "bigint(n_lines) AS n_lines",
        "bigint(n_deleted) AS n_deleted",
    )


def remove_repeated_runs(
    docs: DataFrame,
    length: RunThreshold = RunThreshold(),
    boilerplate_docs: int | None = None,
) -> DataFrame:
    """Return ``docs`` with the text from ``deduplicate_lines``, dropping documents it empties.

    If an ``n_chars`` column is present, it is recomputed for modified texts.
    """
    is_modified = col("n_deleted") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, n_chars).otherwise(col("row.n_chars"))
        )
    retained = _apply_line_deletions(docs, length, boilerplate_docs).filter(
        "emptied IS NOT TRUE"
    )
    return retained.select(row.alias("row")).select("row.*")


def _apply_line_deletions(
    docs: DataFrame, length: RunThreshold, boilerplate_docs: int | None
) -> DataFrame:
    lines = split(coalesce("row.text", lit("")), "\n")
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "deleted")
    cleaned = array_join(transform(retained_indices, lambda i: col("lines")[i]), "\n")
    return (
        documents.join_doc_attributes(
            docs, _find_lines_to_delete(docs, length, boilerplate_docs)
        )
        .withColumn("lines", lines)
        .select(
            "doc",
            "row",
            "emptied",
            when(col("deleted").isNull(), col("row.text"))
            .otherwise(cleaned)
            .alias("text"),
            F.size("lines").alias("n_lines"),
            zeroifnull(array_size("deleted")).alias("n_deleted"),
        )
    )


def _find_lines_to_delete(
    docs: DataFrame, length: RunThreshold, boilerplate_docs: int | None
) -> SizedFrame:
    """Return the line numbers to delete per affected ``doc``, and whether only blanks remain."""
    hashed_docs = docs.select(documents.doc_key(), _hash_lines(length).alias("lines"))
    hashed_docs = materialize(hashed_docs).frame
    occurrences = materialize(_fingerprints(hashed_docs, length)).frame
    duplicates = materialize(
        occurrences.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = salted_join(occurrences, duplicates.frame, ["fingerprint"], "inner")
    runs = _expand_to_runs(matches, length)
    if boilerplate_docs is not None:
        runs = runs.union(_find_boilerplate_runs(hashed_docs, length, boilerplate_docs))
    runs = materialize(runs).frame

    start = struct("doc", "first_line")
    earliest = runs.groupBy("run").agg(
        F.min(start).alias("earliest"), count("*").alias("count")
    )
    duplicate_runs = materialize(earliest.filter("count > 1").drop("count")).frame
    non_blank = when(array_contains("numbers", col("number")), col("number"))
    return materialize(
        salted_join(runs, duplicate_runs, ["run"], "inner")
        .filter(start > col("earliest"))
        .selectExpr("*", "explode(sequence(first_line, array_max(numbers))) AS number")
        .groupBy("doc", "n_filled")
        .agg(
            collect_set("number").alias("deleted"),
            collect_set(non_blank).alias("filled"),
        )
        .selectExpr("doc", "deleted", "size(filled) = n_filled AS emptied")
    )


def _hash_lines(length: RunThreshold) -> Column:
    """Return each non-blank line's number, two hashes and word count capped at ``min_words``."""
    trimmed = transform(
        split(documents.text(), "\n"),
        lambda line: btrim(line, lit(documents.WHITESPACE)),
    )

    def hash_line(line: Column, line_number: Column) -> Column:
        line_struct = struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            crc32(line).alias("check"),
            F.size(split(line, r"\s+", length.min_words)).alias("words"),
        )
        return when(line != "", line_struct)

    return array_compact(transform(trimmed, hash_line))


def _fingerprints(hashed_docs: DataFrame, length: RunThreshold) -> DataFrame:
    """Select lines that have the minimum hash in some window, with their context in ``around``.

    ``around`` covers the largest possible window on each side, null-padded at document boundaries.
    """
    radius = length.min_lines - 1
    padding = array_repeat(lit(None), radius)
    contexts = transform("lines", lambda _, i: F.slice("padded", i + 1, 2 * radius + 1))
    return (
        hashed_docs.withColumn("padded", concat(padding, "lines", padding))
        .withColumn("n_filled", F.size("lines"))
        .select("doc", "n_filled", explode(contexts).alias("around"))
        .filter(
            reduce(or_, (is_minimum for _, _, is_minimum in _candidate_windows(length)))
        )
        .withColumn("fingerprint", col("around")[radius]["hash"])
    )


def _expand_to_runs(occurrences: DataFrame, length: RunThreshold) -> DataFrame:
    """Extend each fingerprint both ways into every ``run`` whose first window selected it.

    Runs of up to ``min_lines`` lines are sufficient, since longer runs are composed of them.
    """
    extensions = (
        when(
            is_minimum
            & (size <= n_lines)
            & col("around")[start + n_lines - 1].isNotNull(),
            F.slice("around", start + 1, n_lines),
        )
        for start, size, is_minimum in _candidate_windows(length)
        for n_lines in range(length.min_lines - start, length.min_lines + 1)
    )
    extended = occurrences.withColumn("lines", explode(array(*extensions)))
    return _to_runs(extended.filter("lines IS NOT NULL"))


def _find_boilerplate_runs(
    hashed_docs: DataFrame, length: RunThreshold, min_docs: int
) -> DataFrame:
    """Return a one-line run per occurrence of a short line in at least ``min_docs`` documents."""
    short_lines = (
        hashed_docs.selectExpr(
            "doc", "size(lines) AS n_filled", "explode(lines) AS line"
        )
        .filter(col("line.words") < length.min_words)
        .select("*", "line.hash", "line.check")
    )
    doc_counts = short_lines.groupBy("hash", "check").agg(
        count_distinct("doc").alias("docs")
    )
    boilerplate = materialize(doc_counts.filter(col("docs") >= min_docs).drop("docs"))
    occurrences = lookup_join(short_lines, boilerplate, ["hash", "check"], "inner")
    return _to_runs(occurrences.withColumn("lines", array("line")))


def _to_runs(occurrences: DataFrame) -> DataFrame:
    return occurrences.selectExpr(
        "doc",
        "n_filled",
        "struct(xxhash64(lines.hash), xxhash64(lines.check)) AS run",
        "lines[0].number AS first_line",
        "lines.number AS numbers",
    )


def _candidate_windows(length: RunThreshold) -> list[tuple[int, Column, Column]]:
    """Return the windows that may contain the middle line of ``around``.

    Each tuple holds the start offset, the window size (null if the document ends too early), and
    whether the middle line is the window's leftmost minimum hash.
    """
    middle = length.min_lines - 1
    context = [col("around")[i] for i in range(2 * middle + 1)]
    fingerprint = context[middle]["hash"]
    windows = []
    for start in range(middle + 1):
        lines = context[start : start + length.min_lines]
        word_totals = accumulate(line["words"] for line in lines[:-1])
        size = coalesce(
            *(
                when(n_words >= length.min_words, n)
                for n, n_words in enumerate(word_totals, 1)
            ),
            when(lines[-1].isNotNull(), length.min_lines),
        )
        conditions = [start + size > middle]
        for i, line in enumerate(lines, start):
            sorts_after = (
                line["hash"] > fingerprint
                if i < middle
                else line["hash"] >= fingerprint
            )
            conditions.append((start + size <= i) | sorts_after)
        windows.append((start, size, reduce(and_, conditions)))
    return windows
