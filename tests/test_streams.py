"""Tests that streaming results are independent of input order, batching and restarts."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from coppice import SchemaError, SettingsError
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.plans.case_data_sql import MESSAGE_STATUSES
from coppice.session import configured
from coppice.sources.folders import Folder
from coppice.sources.tables import read_raw_table, read_table, stream_table
from coppice.streaming import arrivals, arrivals_sql, outcomes, outcomes_sql
from coppice.streaming.deliveries import deduplicate_stream
from coppice.streaming.lanes import Side, salted_stream_join
from coppice.streaming.runner import Pace, append_sink, run_sinks
from tests.support import LARGE_DATA_CONFIG, add_file, assert_matches_sql, write_tables

STREAM_CASES = [
    (arrivals.assign_profiles_stream, ["arrivals"], arrivals_sql.STREAMED_ASSIGNMENTS),
    (arrivals.stream_daily_type_counts, ["arrivals"], arrivals_sql.DAILY_TYPE_COUNTS),
    (
        arrivals.stream_application_status,
        ["arrivals", "decisions"],
        arrivals_sql.APPLICATION_STATUS,
    ),
    (
        arrivals.stream_intake_assignment,
        ["intake_messages"],
        arrivals_sql.INTAKE_ASSIGNMENTS,
    ),
    (outcomes.stream_tree_nodes, ["applications"], outcomes_sql.STREAMED_NODES),
    (
        outcomes.stream_hits_after_approval,
        ["decisions", "hit_reports"],
        outcomes_sql.APPROVAL_HIT_PAIRS,
    ),
]


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("*/_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_output_is_exactly_once_after_restart(
    spark, awkward, tmp_path, job, streamed, statement
):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    rng = random.Random(6)
    shuffled_rows = {
        table: rng.sample(awkward[table], len(awkward[table])) for table in streamed
    }
    for table, rows in awkward.items():
        add_file(
            data_dir, table, shuffled_rows[table][::2] if table in streamed else rows
        )
    with configured(spark, LARGE_DATA_CONFIG):
        job(spark, data_dir, output_dir)

    remove_last_checkpoint_commit(output_dir)
    for table, rows in shuffled_rows.items():
        add_file(data_dir, table, rows[1::2])
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, statement)

    if job is arrivals.stream_intake_assignment:
        quarantine_df = read_raw_table(spark, output_dir, "unreadable_messages")
        expected_sql = f"""SELECT message_id, status AS reason FROM ({MESSAGE_STATUSES})
            WHERE status NOT IN ('accepted', 'superseded')"""
        assert_matches_sql(
            quarantine_df.select("message_id", "reason"), data_dir, expected_sql
        )


def test_streaming_output_is_readable_by_table_name(spark, awkward_dir, tmp_path):
    arrivals.stream_daily_type_counts(
        spark, awkward_dir, tmp_path, Pace(files_per_batch=1)
    )
    assert (tmp_path / "daily_type_counts" / "changes=1").is_dir()
    counts_df = read_raw_table(spark, tmp_path, "daily_type_counts")
    assert_matches_sql(counts_df, awkward_dir, arrivals_sql.DAILY_TYPE_COUNTS)


def test_stream_reads_from_catalog_table(spark, awkward_dir, tmp_path):
    spark.sql(f"CREATE DATABASE inflow LOCATION '{tmp_path}/inflow'")
    read_table(spark, awkward_dir, "applications").write.saveAsTable(
        "inflow.applications"
    )
    nodes_df = outcomes.stream_tree_nodes(spark, "catalog:inflow")
    assert_matches_sql(nodes_df, awkward_dir, outcomes_sql.STREAMED_NODES)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "applications.parquet").mkdir()
    assert outcomes.stream_tree_nodes(spark, tmp_path).collect() == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_rejects_source_with_missing_column(spark, awkward_dir, tmp_path):
    cases_df = spark.read.parquet(f"{awkward_dir}/applications.parquet")
    cases_df.drop("office").write.parquet(f"{tmp_path}/applications.parquet")
    with pytest.raises(SchemaError, match="column office is missing"):
        outcomes.stream_tree_nodes(spark, tmp_path)


def test_stream_stream_join_starts_with_empty_source_directories(
    spark, awkward, tmp_path
):
    for table in ("arrivals", "hit_sources"):
        add_file(tmp_path, table, awkward[table])
    for table in ("decisions", "hit_reports"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert outcomes.stream_hits_after_approval(spark, tmp_path).collect() == []


def test_micro_batches_are_deduplicated_before_state_store(spark, tmp_path):
    add_file(
        tmp_path, "hit_reports", [{"hit_id": 2**62 + 1}] * 5000 + [{"hit_id": 2**62}]
    )
    add_file(tmp_path, "hit_reports", [{"hit_id": 2**62 + 1}] * 5000)
    reports_df = stream_table(spark, tmp_path, "hit_reports", files_per_batch=1)
    sink = append_sink(
        Folder(spark, tmp_path / "out"), deduplicate_stream(reports_df, "hit_id")
    )

    query = sink.writer.trigger(availableNow=True).start()
    query.awaitTermination()

    assert sorted(row.hit_id for row in sink.read().collect()) == [2**62, 2**62 + 1]
    metrics = [
        progress.stateOperators[0].customMetrics for progress in query.recentProgress
    ]
    assert [batch_metrics["numDroppedDuplicateRows"] for batch_metrics in metrics] == [
        0,
        1,
    ]


def test_salted_join_balances_key_that_becomes_hot_after_empty_start(spark, tmp_path):
    def run_join(base_grid):
        reports_df = stream_table(spark, tmp_path, "hit_reports", 9)
        arrivals_df = stream_table(spark, tmp_path, "arrivals", 9)
        empty_df = spark.range(0).toDF("applicant_id")
        sides = Side(reports_df, "hit_id", empty_df), Side(
            arrivals_df, "application_id", empty_df
        )
        joined_df = salted_stream_join(
            *sides, "applicant_id", Folder(spark, tmp_path / "grids"), base_grid
        )
        output_df = joined_df.withColumn("task", spark_partition_id())
        return run_sinks(
            spark, Pace(), append_sink(Folder(spark, tmp_path / "out"), output_df)
        )

    write_tables(tmp_path)
    assert run_join(base_grid=4).isEmpty()
    add_file(
        tmp_path, "hit_reports", [{"hit_id": n, "applicant_id": 7} for n in range(100)]
    )
    add_file(
        tmp_path,
        "arrivals",
        [{"application_id": n, "applicant_id": 7} for n in range(100)],
    )
    rows = run_join(base_grid=4).collect()
    assert (
        len(rows) == len({(row.hit_id, row.application_id) for row in rows}) == 10_000
    )
    assert max(Counter(row.task for row in rows).values()) < 5000
    with pytest.raises(SettingsError, match="base grid"):
        run_join(base_grid=2)


def test_large_lookup_table_is_not_shuffled_or_sorted_per_batch(
    spark, awkward_dir, capsys
):
    with configured(spark, LARGE_DATA_CONFIG):
        lookup_df = spark.range(4000).selectExpr(
            "id AS application_id", "-id AS looked_up"
        )
        decisions_df = stream_table(spark, awkward_dir, "decisions", 9)
        backlog_df = read_table(spark, awkward_dir, "decisions")
        joined_df = lookup_join(
            decisions_df,
            materialize(lookup_df),
            ["application_id"],
            "inner",
            backlog_df,
        )
        query = joined_df.writeStream.format("noop").trigger(availableNow=True).start()
        query.awaitTermination()
    query.explain()
    plan, _, _ = capsys.readouterr().out.partition("== Initial Plan ==")
    assert "SortMergeJoin" in plan and "_salt" in plan
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
