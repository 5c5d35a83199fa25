"""Test that each corpus pipeline stage drops the expected rows. The toxic term is synthetic."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    bag,
    make_corpus_df,
    edge_case_documents,
    random_text,
    table,
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    rng = random.Random(21)
    item = random_text(rng, 25)
    passage = random_text(rng, 60)
    original = random_text(rng, 200)
    rows = [
        (i, f"{random_text(rng, 20)}. {'zworx ' * (i < 40)}{random_text(rng, 5)}")
        for i in range(160)
    ]
    rows += [(200, f"first\n{passage}"), (201, f"{passage}\nsecond"), (202, passage)]
    rows += [
        (300, original),
        (301, f"{original} again"),
        (400, f"{random_text(rng, 50)} {item}"),
    ]
    labels = [(i, int(i < 40)) for i in range(150)]
    tables = {
        "documents": make_corpus_df(spark, rows + edge_case_documents()),
        "labels": table(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": table(spark, [(1, item)], item_id=pa.int64(), text=pa.string()),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_stages_drop_expected_rows_and_rerun_skips_completed(
    spark, planted, tmp_path, monkeypatch
):
    plan_df = corpus_pipeline.run(spark, planted, str(tmp_path))

    input_df = spark.read.parquet(f"{planted}/documents.parquet")
    dropped_ids = {
        "toxicity": range(40),
        "line_dedup": [202, None],
        "near_dedup": [301, 907],
        "decontamination": [400],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [*dropped_ids, "packing"]
    for name, doc_ids in dropped_ids.items():
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == input_df.dtypes
        assert bag(input_df.select("doc_id")) == bag(output_df.select("doc_id")) + bag(
            zip(doc_ids)
        )
        input_df = output_df
    assert input_df.filter("doc_id = 201").first().text == "second"
    assert bag(plan_df.filter("piece = 0").select("doc_id")) == bag(
        input_df.select("doc_id")
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in [*dropped_ids, "packing"]]
    )
    assert bag(corpus_pipeline.run(spark, planted, str(tmp_path))) == bag(plan_df)


def test_all_stages_handle_empty_input(spark, planted, tmp_path):
    docs_df = make_corpus_df(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, planted).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.count() == 0
