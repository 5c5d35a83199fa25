"""Cluster near-duplicate documents with MinHash LSH.

Exact duplicates are merged first. Each distinct text is assigned to one bucket per signature band,
and each bucket forms a star graph: members are compared with a single centre rather than pairwise.
This connects a cluster of near duplicates with roughly one comparison per member.

A member that does not match its centre may still match another member. If a bucket still spans
several components, each member outside the largest one becomes the centre of an additional star.
These candidate edges are pruned using the parity bitmaps. The resulting components are the same as
for an all-pairs comparison within each bucket, and every edge is verified on the full shingle sets.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from coppice.llm import documents
from coppice.llm.batches import limit_arrow_batch_size, split_batches
from coppice.llm.components import connected_components
from coppice.llm.documents import DOC_KEY_TYPE
from coppice.llm.minhash import MinHashConfig, MinHashSketcher, shingle_set
from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join, salted_join

_MEMBERS_PER_TASK = 256


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, with nulls last.
    ``kept`` is true for that document, including any duplicates of its row. Null texts and texts
    with no words have no shingles and never match. Texts are compared in full, without truncation.
    """
    return _assign_components(docs, config).selectExpr(
        "doc.doc_id", "n_shingles", "root.doc_id AS component_id", "doc = root AS kept"
    )


def remove_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return exactly one row of ``docs`` per component found by ``find_near_duplicates``."""
    doc_counts = (
        _assign_components(docs, config)
        .groupBy("doc", expr("doc = root AS kept"))
        .count()
    )
    duplicates = materialize(
        doc_counts.filter("NOT kept OR count > 1"), repeated=count_if("kept")
    )
    flagged = documents.join_doc_attributes(docs, duplicates)
    retained = flagged.filter("kept IS NULL")
    if duplicates.totals["repeated"]:
        retained = retained.union(flagged.filter("kept").dropDuplicates(["doc"]))
    return retained.select("row.*")


def _assign_components(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and the component ``root`` for each input row."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(documents.doc_key(), documents.text())
    sketches = materialize(_compute_sketches(texts, config)).frame
    unique_docs = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc").alias("doc"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
            first(struct("n_shingles", "parity")).alias("sketch"),
        )
        .withColumn("number", monotonically_increasing_id())
    ).frame

    roots = _cluster_texts(texts, unique_docs, config).renamed("doc", "root")
    digest_roots = materialize(
        unique_docs.join(roots.join_side, "doc", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .select("digest", coalesce("root", "doc").alias("root"))
    )
    doc_digests = sketches.select("doc", "digest", "n_shingles")
    return lookup_join(doc_digests, digest_roots, ["digest"]).select(
        "doc", "n_shingles", coalesce("root", "doc").alias("root")
    )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = MinHashSketcher(config)
        for batch in split_batches(batches):
            key_columns = {"doc": batch["doc"], "digest": batch["digest"]}
            yield pa.record_batch(key_columns | sketcher.sketch(batch["text"]))

    return texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        sketch_batches,
        f"doc {DOC_KEY_TYPE}, digest binary, n_shingles long, "
        "buckets array<long>, parity array<long>",
    )


def _cluster_texts(
    texts: DataFrame, unique_docs: DataFrame, config: MinHashConfig
) -> SizedFrame:
    """Return the connected components of the near-duplicate graph over ``unique_docs``."""
    banded = unique_docs.select("number", explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("number").alias("centre"), count("*").alias("n")
    )
    centres = materialize(buckets.filter("n > 1").drop("n")).frame
    members = materialize(salted_join(banded, centres, ["bucket"], "inner")).frame

    # Only texts that share a bucket with another text need further processing.
    candidate_ids = members.select("number").distinct()
    candidates = materialize(
        unique_docs.drop("digest", "copies").join(candidate_ids, "number")
    )
    candidate_texts = materialize(
        texts.join(candidates.select("doc").join_side, "doc")
        .dropDuplicates(["doc"])
        .select("doc", col("text").cast("binary"))
    ).frame

    pairs = members.filter("number != centre").select("number", "centre").distinct()
    pairs = pairs.join(candidates.frame, "number")
    centre_docs = candidates.frame.selectExpr(
        "number AS centre", "doc AS other", "sketch AS other_sketch"
    )
    pairs = salted_join(pairs, centre_docs, ["centre"], "inner", keys_like=members)
    star_edges = materialize(
        pairs.filter(_passes_sketch_filter(config)).select("doc", "other")
    ).frame
    roots = connected_components(_verify_edges(star_edges, candidate_texts, config))

    extra_edges = materialize(
        _remaining_candidate_edges(members, candidates.frame, roots, config)
    )
    if not extra_edges.rows:
        return roots
    verified = materialize(_verify_edges(extra_edges.frame, candidate_texts, config))
    return (
        connected_components(roots.frame.union(verified.frame))
        if verified.rows
        else roots
    )


def _remaining_candidate_edges(
    members: DataFrame, candidates: DataFrame, roots: SizedFrame, config: MinHashConfig
) -> DataFrame:
    """Return candidate edges between components, emitting each pair in its first shared bucket."""
    labelled = materialize(
        candidates.join(roots.renamed("doc", "root").join_side, "doc", "left").select(
            "number", "doc", "buckets", "sketch", coalesce("root", "doc").alias("root")
        )
    )
    mixed_buckets = materialize(
        members.join(labelled.select("number", "root").join_side, "number")
        .groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", "count").alias("largest"),
            ceil(F.sum("count") / _MEMBERS_PER_TASK).alias("parts"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
        .drop("groups")
    )
    nodes = lookup_join(members.drop("centre"), mixed_buckets, ["bucket"], "inner")
    prev_buckets = expr("slice(buckets, 1, int(array_position(buckets, bucket)) - 1)")
    nodes = (
        nodes.join(labelled.frame, "number")
        .withColumn("earlier", prev_buckets)
        .drop("buckets")
    )
    nodes = materialize(nodes).frame
    # Salt large buckets to spread them across tasks, replicating the new centres for each salt.
    salted_members = nodes.withColumn("part", pmod(xxhash64("number"), "parts"))
    new_centres = nodes.filter("root != largest").selectExpr(
        "bucket",
        "explode(sequence(0, parts - 1)) AS part",
        "doc AS other",
        "sketch AS other_sketch",
        "root AS other_root",
        "earlier AS other_earlier",
    )
    roots_differ = expr("root = largest OR root < other_root")
    is_edge = (
        roots_differ
        & ~arrays_overlap("earlier", "other_earlier")
        & _passes_sketch_filter(config)
    )
    return (
        new_centres.join(salted_members, ["bucket", "part"])
        .filter(is_edge)
        .select("doc", "other")
    )


def _passes_sketch_filter(config: MinHashConfig) -> Column:
    """Build a predicate that is false only if ``sketch`` and ``other_sketch`` rule out a match."""
    numerator, denominator = config.ratio
    size = col("sketch.n_shingles")
    other_size = col("other_sketch.n_shingles")
    max_distance = floor(
        (size + other_size) * (denominator - numerator) / (denominator + numerator)
    )
    parity = col("sketch.parity")
    other_parity = col("other_sketch.parity")
    shorter = when(size <= other_size, parity).otherwise(other_parity)
    longer = when(size <= other_size, other_parity).otherwise(parity)

    def count_differing_bits(word: Column, i: Column) -> Column:
        folded = get(longer, i).bitwiseXOR(zeroifnull(get(longer, i + F.size(shorter))))
        return bit_count(word.bitwiseXOR(folded))

    distance = aggregate(
        transform(shorter, count_differing_bits), lit(0), lambda acc, x: acc + x
    )
    comparable = F.size(longer) <= 2 * F.size(shorter)
    return (F.abs(size - other_size) <= max_distance) & (
        ~comparable | (distance <= max_distance)
    )


def _verify_edges(
    edges: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the (``doc``, ``other``) edges whose exact Jaccard similarity meets the threshold."""
    numerator, denominator = config.ratio
    width = config.shingle_words

    def is_match(text: pa.Scalar, other_text: pa.Scalar) -> bool:
        left = shingle_set(text.as_py(), width)
        right = shingle_set(other_text.as_py(), width)
        overlap = len(left & right)
        return overlap * denominator >= (len(left) + len(right) - overlap) * numerator

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array(
                map(is_match, batch["text"], batch["other_text"]), pa.bool_()
            )
            yield batch.select(["doc", "other"]).filter(mask)

    pairs = salted_join(edges, texts, ["doc"], "inner")
    pairs = salted_join(
        pairs, texts.toDF("other", "other_text"), ["other"], "inner", edges
    )
    return pairs.mapInArrow(verify_batches, f"doc {DOC_KEY_TYPE}, other {DOC_KEY_TYPE}")
