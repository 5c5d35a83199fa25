"""Tests for document-level training and sentence-level toxicity detection. Insults are made up."""

import random
import zlib
from unittest.mock import patch

import pyarrow as pa
import pytest

from coppice.llm import noisy_or, queries, toxicity
from coppice.llm.toxicity import fit_toxicity, score_toxicity, remove_toxic
from tests.llm.support import (
    bag,
    make_corpus_df,
    edge_case_documents,
    random_text,
    sample_rows,
    table,
)

INSULTS = ("zworx", "qyjjaw", "vwazzy")


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def labelled_texts(count, seed):
    """Yield (text, toxic sentence or None) pairs. Every fourth text contains one insult."""
    rng = random.Random(seed)
    for i in range(count):
        sentences = [
            random_text(rng, rng.randint(3, 9)) for _ in range(rng.randint(1, 12))
        ]
        toxic_sentence = None
        if i % 4 == 0:
            toxic_sentence = (
                f"{random_text(rng, 3)} {rng.choice(INSULTS)} {random_text(rng, 2)}"
            )
            sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
        yield "İ😀! " + ". ".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_sentences = zip(*labelled_texts(400, seed=19))
    label_rows = [
        (doc_id, int(bool(sentence))) for doc_id, sentence in enumerate(toxic_sentences)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (5000, 1),
        (900, 1),
        (905, 0),
        (907, 0),
    ]
    docs_df = make_corpus_df(spark, [*enumerate(texts), *edge_case_documents()])
    return fit_toxicity(
        docs_df, labels(spark, label_rows + edge_case_labels), examples_per_class=200
    )


def test_locates_toxic_sentence_in_unseen_texts(spark, model):
    texts, toxic_sentences = zip(*labelled_texts(200, seed=20))
    for row in score_toxicity(make_corpus_df(spark, enumerate(texts)), model).collect():
        detected = [texts[row.doc_id][span.start : span.end] for span in row.offending]
        assert detected == (
            [toxic_sentences[row.doc_id]] if toxic_sentences[row.doc_id] else []
        )
        assert (row.score >= 0.5) == bool(detected)


def test_removes_long_text_with_single_trailing_insult(spark, model):
    clean_rows = edge_case_documents()
    docs_df = make_corpus_df(
        spark,
        [*clean_rows, (905, dict(clean_rows)[905] + " You ZWORX!"), (None, "qyjjaw")],
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert bag(filtered_df.select("doc_id", "text")) == bag(clean_rows)


def test_score_without_cues_is_independent_of_text_length(spark, model):
    rows = [(1, None), (2, ""), (3, "?! ..."), (4, "Fine. " * 200_000)]
    scored = score_toxicity(make_corpus_df(spark, rows), model).collect()
    assert [(row.score, row.offending) for row in scored] == [(scored[0].score, [])] * 4
    assert 0 < scored[0].score < 0.05
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []


def test_learns_rare_insult_among_thousands_of_frequent_cues(spark):
    # Synthetic near-duplicates of one long toxic text, whose words all outrank the rare insult.
    rng = random.Random(22)
    long_text = ". ".join(random_text(rng, 10) for _ in range(170))
    toxic_texts = [f"{long_text}. zworx {i}" for i in range(20)]
    toxic_texts += [
        f"{random_text(rng, 8)}. {random_text(rng, 3)} qyjjaw" for _ in range(8)
    ]
    texts = toxic_texts + [random_text(rng, 12) for _ in range(200)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    with patch.object(toxicity, "fit_noisy_or", wraps=toxicity.fit_noisy_or) as fit_spy:
        model = fit_toxicity(make_corpus_df(spark, enumerate(texts)), labels_df)
    filtered_df = remove_toxic(
        make_corpus_df(spark, [(1, "You qyjjaw!"), (2, "Good day!")]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]
    assert len(fit_spy.call_args.args[1]) > 5000


def test_distributed_fit_matches_driver_fit(spark, monkeypatch):
    # Both fits run identical iterations, so a few are enough to compare them.
    monkeypatch.setattr(noisy_or, "_STEPS", 4)
    texts, toxic_sentences = zip(*labelled_texts(200, seed=23))
    docs_df = make_corpus_df(spark, enumerate(texts))
    labels_df = labels(
        spark,
        [
            (doc_id, int(bool(sentence)))
            for doc_id, sentence in enumerate(toxic_sentences)
        ],
    )
    driver_model = fit_toxicity(docs_df, labels_df)

    monkeypatch.setattr(toxicity, "_COLLECTED_PLACES", 0)
    monkeypatch.setattr(toxicity, "_PLACES_PER_PART", 8)
    with patch.object(toxicity, "fit_noisy_or", wraps=toxicity.fit_noisy_or) as fit_spy:
        distributed_model = fit_toxicity(docs_df, labels_df)
    assert fit_spy.call_args.args[0].parts.count() > 10
    assert distributed_model.cues.tolist() == driver_model.cues.tolist() != []
    assert distributed_model.weights == pytest.approx(driver_model.weights, rel=1e-9)
    assert distributed_model.leak == pytest.approx(driver_model.leak, rel=1e-9)


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_removes_nothing_without_toxic_training_examples(spark, marks):
    docs_df = make_corpus_df(spark, [(1, "zworx")])
    assert (
        remove_toxic(docs_df, fit_toxicity(docs_df, labels(spark, marks))).count() == 1
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    held_out_ids = {
        row.doc_id for row in scored if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids
    eval_rows = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in eval_rows
    ) >= 0.95 * len(eval_rows)

    flipped_labels = (
        (doc_id, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in true_labels.items()
    )
    labels(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert bag(queries.toxicity_scores(spark, str(tmp_path))) == bag(scored)
