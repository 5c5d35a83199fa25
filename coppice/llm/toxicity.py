"""Sentence-level toxicity scoring, trained on document-level labels.

A document is toxic if any of its sentences is (``noisy_or``). A single insult in a long text is
therefore not diluted, and the score can be attributed to specific sentences.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    crc32,
    expr,
    shiftright,
    sqrt,
    xxhash64,
)

from coppice.llm import documents
from coppice.llm.batches import (
    limit_arrow_batch_size,
    build_list_array,
    offsets,
    split_batches,
)
from coppice.llm.noisy_or import Bags, DistributedBags, chance, fit_noisy_or, hazard
from coppice.llm.sentences import Sentences
from coppice.llm.words import alphanumeric_alphabet
from coppice.operators.frames import materialize

THRESHOLD = 0.5

_SENTENCE_THRESHOLD = 0.1
# A place is a (sentence, cue) match. These two limits affect where training runs, not its input.
_COLLECTED_PLACES = 2**22
_PLACES_PER_PART = 2**19
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: sorted toxic feature hashes (``cues``), their weights and the leak term."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: list[str], alphabet: np.ndarray) -> pa.StructArray:
        """Return the ``score`` and ``offending`` sentences of each text."""
        sentences = Sentences(texts, alphabet)
        sentence_idx, cue_idx = sentences.matches(self.cues)
        hazards = hazard(
            np.bincount(sentence_idx, self.weights[cue_idx], len(sentences.row))
        )
        scores = chance(np.bincount(sentences.row, hazards, len(texts)) + self.leak)
        toxic_idx = np.flatnonzero(
            (scores[sentences.row] >= THRESHOLD)
            & (chance(hazards) >= _SENTENCE_THRESHOLD)
        )
        spans = pa.StructArray.from_arrays(
            [
                sentences.starts[toxic_idx],
                sentences.ends[toxic_idx],
                chance(hazards[toxic_idx]),
            ],
            ["start", "end", "score"],
        )
        offending = build_list_array(spans, sentences.row[toxic_idx], len(texts))
        return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% test split."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5000,
    sparsity: float = 0.1,
) -> ToxicityModel:
    """Train a model on the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses the full texts of at most ``examples_per_class`` documents per class, sampled by
    id hash and reweighted to the true class proportions. Every feature significantly associated
    with the toxic class is used as a cue, with no limit on their number. ``sparsity`` scales a
    penalty on the cue weights, which is higher for cues with weaker evidence.

    Null labels and null ids are ignored. Texts are deduplicated, and count as toxic if any of their
    labels is toxic. Without toxic examples, the model classifies everything as clean.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_labels = materialize(
        labels.select(documents.doc_id(), (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select(documents.doc_id()).distinct(), "doc_id"),
        toxic=count_if("toxic"),
    )
    toxic_sample, clean_sample = (
        doc_labels.frame.filter(condition)
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    examples = materialize(
        docs.select(documents.doc_id(), documents.text())
        .join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic")),
        toxic=count_if("toxic"),
    )
    population_counts, sample_counts = (
        np.array([table.rows - table.totals["toxic"], table.totals["toxic"]]).clip(1)
        for table in (doc_labels, examples)
    )
    class_weights = (
        population_counts
        / population_counts.sum()
        / (sample_counts / sample_counts.sum())
    )

    cues = _select_toxic_features(examples.frame, sample_counts, class_weights).sort_by(
        "feature"
    )
    hashes = cues["feature"].to_numpy()
    bags = _build_bags(examples.frame, hashes, class_weights)
    z_scores = cues["z_score"].to_numpy()
    precision = cues["precision"].to_numpy()
    penalty_factors = (1 - precision) * z_scores.max(initial=0) / z_scores
    weights, leak = fit_noisy_or(
        bags, precision, sparsity * np.sqrt(sample_counts[1]) * penalty_factors
    )
    return ToxicityModel(hashes[weights > 0], weights[weights > 0], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and the ``offending`` sentences for every row of ``docs``.

    ``score`` is the probability that any sentence in the full text is toxic. Texts without a cue,
    including null and empty ones, all get the same low score. If it reaches ``THRESHOLD``, sentences
    with a ``score`` of at least 0.1 are listed with their ``start`` and ``end`` in code points. Rows
    are scored independently on their text alone, so null and duplicate ids are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    predictions = docs.select(
        documents.doc_id(), _predict_toxicity(model).alias("judgement")
    )
    return predictions.select("doc_id", "judgement.*")


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` that ``score_toxicity`` scores below ``THRESHOLD``."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_predict_toxicity(model)["score"] < THRESHOLD)


def _predict_toxicity(model: ToxicityModel) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = alphanumeric_alphabet()
        for texts in batches:
            chunks = (
                batch["text"]
                for batch in split_batches([pa.record_batch({"text": texts})])
            )
            yield pa.concat_arrays(
                [model.judge(chunk.to_pylist(), alphabet) for chunk in chunks]
            )

    return predict(documents.text())


def _select_toxic_features(
    examples: DataFrame, class_counts: np.ndarray, class_weights: np.ndarray
) -> pa.Table:
    """Select features significantly more common in toxic texts, with their smoothed precision."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = alphanumeric_alphabet()
        for batch in split_batches(batches):
            sentences = Sentences(batch["text"].to_pylist(), alphabet)
            for sentence_idx, hashes in sentences.features():
                doc_features = pa.table(
                    {"feature": hashes, "row": sentences.row[sentence_idx]}
                )
                doc_features = doc_features.group_by(
                    ["feature", "row"], use_threads=False
                ).aggregate([])
                labelled = {
                    "feature": doc_features["feature"],
                    "toxic": batch["toxic"].take(doc_features["row"]),
                }
                yield from pa.table(labelled).to_batches()

    toxic, clean = col("toxic"), col("clean")
    toxic_rate = float(class_counts[1] / class_counts.sum())
    z_score = (toxic - toxic_rate * (toxic + clean)) / sqrt(
        (toxic + clean) * toxic_rate * (1 - toxic_rate)
    )
    precision = toxic / (toxic + clean * float(class_weights[0] / class_weights[1]) + 2)
    return (
        examples.mapInArrow(extract_features, "feature long, toxic boolean")
        .groupBy("feature")
        .agg(count_if(toxic).alias("toxic"), count_if(~toxic).alias("clean"))
        .filter(
            (toxic >= 2)
            & (z_score >= 3)
            & (toxic * (1 - toxic_rate) >= 2 * clean * toxic_rate)
        )
        .select("feature", z_score.alias("z_score"), precision.alias("precision"))
        .toArrow()
    )


def _build_bags(
    examples: DataFrame, cues: np.ndarray, class_weights: np.ndarray
) -> Bags | DistributedBags:
    """Convert examples to bags of sentences, collecting them to the driver only if small enough."""

    def find_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = alphanumeric_alphabet()
        for batch in split_batches(batches):
            sentences = Sentences(batch["text"].to_pylist(), alphabet)
            sentence_idx, cue_idx = sentences.matches(cues)
            yield pa.record_batch(
                {
                    "order": batch["order"],
                    "toxic": batch["toxic"],
                    "sentence": build_list_array(
                        sentence_idx, sentences.row[sentence_idx], batch.num_rows
                    ),
                    "cue": build_list_array(
                        cue_idx, sentences.row[sentence_idx], batch.num_rows
                    ),
                }
            )

    schema = "order long, toxic boolean, sentence array<long>, cue array<long>"
    matches = examples.withColumn("order", xxhash64("text")).mapInArrow(
        find_cues, schema
    )
    matches = materialize(matches, places=expr("zeroifnull(sum(size(cue)))"))
    if matches.totals["places"] <= _COLLECTED_PLACES:
        return _to_bags(matches.frame.toArrow(), class_weights)
    return _build_distributed_bags(
        matches.frame, matches.totals["places"], class_weights
    )


def _build_distributed_bags(
    matches: DataFrame, places: int, class_weights: np.ndarray
) -> DistributedBags:
    """Split the examples into checkpointed buckets by the leading bits of their ``order``."""

    def serialize_bags(table: pa.Table) -> pa.Table:
        bags = _to_bags(table, class_weights)
        payload = {"instances": [len(bags.bag)], "bags": [pickle.dumps(vars(bags))]}
        return pa.table({"part": table["part"][:1], **payload})

    bucket_bits = max((places // _PLACES_PER_PART).bit_length(), 1)
    buckets = materialize(
        matches.withColumn("part", shiftright("order", 64 - bucket_bits))
        .repartition(matches.sparkSession.sparkContext.defaultParallelism, "part")
        .groupBy("part")
        .applyInArrow(serialize_bags, "part long, instances long, bags binary")
    ).frame
    bucket_ids, instance_counts = zip(
        *sorted(buckets.select("part", "instances").collect())
    )
    bucket_offsets = dict(zip(bucket_ids, offsets(instance_counts).tolist()))
    bags_rdd = buckets.rdd.map(
        lambda row: (bucket_offsets[row.part], Bags(**pickle.loads(row.bags)))
    )
    return DistributedBags(bags_rdd, sum(instance_counts))


def _to_bags(matches: pa.Table, class_weights: np.ndarray) -> Bags:
    """Convert cue ``matches`` to bags, in an order that is independent of partitioning."""
    table = matches.sort_by("order")
    labels = table["toxic"].to_numpy().astype(int)
    bag_idx = pc.list_parent_indices(table["sentence"]).to_numpy().astype(np.int64)
    instance_keys = bag_idx << 32 | pc.list_flatten(table["sentence"]).to_numpy()
    instance_keys, instance_idx = np.unique(instance_keys, return_inverse=True)
    cue_idx = pc.list_flatten(table["cue"]).to_numpy()
    return Bags(
        labels, class_weights[labels], instance_keys >> 32, instance_idx, cue_idx
    )
