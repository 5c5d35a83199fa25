"""Tests for operators that handle large or skewed tables, and for the main query plans."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from coppice import assign, grow_tree
from coppice.defaults import FEATURES, SOURCES, DEFAULT_PROFILE_SETTINGS
from coppice.functions.times import in_years_before
from coppice.operators.changes import merge_changes
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.running import (
    MAX,
    MIN,
    SUM,
    with_running_aggregates,
    with_trailing_sums,
    with_row_index,
)
from coppice.plans.assignment import review_sample
from coppice.plans.follow_up import prior_five_year_rates
from coppice.plans.inputs import load_active_rules, deduplicate_with_profile
from coppice.session import MAX_BROADCAST_BYTES, configured
from coppice.sources.tables import read_table
from tests.support import LARGE_DATA_CONFIG, add_file, assert_same_rows, frame

MANY_PARTITIONS_CONF = LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "24"}


def get_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):\w", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def get_largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect()).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_broadcasts_only_tables_below_size_threshold(spark, capsys):
    df = spark.range(10)
    narrow, wide = (
        materialize(df.withColumn("text", lit("x" * size))) for size in (1, 5000)
    )
    with configured(spark, {MAX_BROADCAST_BYTES: "10000"}):
        assert "BroadcastHashJoin" in get_query_plan(
            lookup_join(df, narrow, ["id"]), capsys
        )
        assert "Broadcast" not in get_query_plan(lookup_join(df, wide, ["id"]), capsys)


def test_checkpoint_partition_count_scales_with_data_size(spark):
    df = spark.range(20_000, numPartitions=20)
    small, large = (
        materialize(df.withColumn("text", lit("x" * size))) for size in (1, 3000)
    )
    assert small.frame.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert large.frame.rdd.getNumPartitions() == 20


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_balances_hot_and_null_keys_and_matches_plain_join(spark, how):
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(8000).selectExpr("id div 2 AS key", "id AS value")
    expected = df.join(lookup_df, "key", how).collect()
    with configured(spark, MANY_PARTITIONS_CONF):
        joined_df = lookup_join(df, materialize(lookup_df), ["key"], how)
        assert_same_rows(joined_df.collect(), expected)
        assert get_largest_partition_fraction(joined_df) < 0.15


def test_lookup_join_balances_duplicate_rows_across_partitions(spark):
    df = spark.range(6000, numPartitions=32).selectExpr("if(id % 3 = 0, 7, id) AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    expected = df.join(lookup_df, "key").collect()
    with configured(spark, MANY_PARTITIONS_CONF):
        joined_df = lookup_join(df, materialize(lookup_df), ["key"])
        assert_same_rows(joined_df.collect(), expected)
        assert get_largest_partition_fraction(joined_df) < 0.15


def test_running_aggregates_match_window_functions(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot"] * 4 + [None, None, str(n)]),
            n,
            *[rng.choice([None, -n, n])] * 3,
        )
        for n in range(600)
    ]
    df = frame(spark, rows, "key string, n int, a long, b long, c long")
    window = Window.partitionBy("key").orderBy(desc("n"))
    window_exprs = (agg_func("a").over(window) for agg_func in (F.sum, F.min, F.max))
    expected = df.select("key", "n", *window_exprs).collect()
    with configured(spark, MANY_PARTITIONS_CONF):
        result = with_running_aggregates(
            df, ["key"], ["n"], descending=True, a=SUM, b=MIN, c=MAX
        )
        assert_same_rows(result.collect(), expected)


def test_running_aggregates_shuffle_rows_once(spark, capsys):
    df = spark.range(5000).selectExpr(
        "id % 2 AS key", "id", "1 AS total", "uuid() AS payload"
    )
    with configured(spark, MANY_PARTITIONS_CONF):
        totals_df = with_running_aggregates(df, ["key"], ["id"], total=SUM)
        shuffle_inputs = re.findall(
            r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(totals_df, capsys)
        )
        assert sum("payload" in columns for columns in shuffle_inputs) == 1
        assert totals_df.filter("total = id div 2 + 1").count() == 5000


def test_global_row_index_uses_multiple_partitions(spark):
    with configured(spark, MANY_PARTITIONS_CONF):
        indexed_df = with_row_index(spark.range(5000), "position", ["id"]).checkpoint()
    assert indexed_df.filter("position = id").count() == 5000
    assert get_largest_partition_fraction(indexed_df) < 0.25


@pytest.mark.usefixtures("either_size")
def test_trailing_sums_include_window_start_and_exclude_current_timestamp(spark):
    start = datetime(2024, 3, 30, 2, 30)
    day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)
    timestamps = [
        start,
        start,
        start + epsilon,
        start + 2 * day,
        start + 2 * day + epsilon,
    ]
    df = frame(
        spark,
        [(None, timestamp, i, 10**i) for i, timestamp in enumerate(timestamps)],
        "key string, time timestamp_ntz, id long, value long",
    )
    sums_df = with_trailing_sums(df, ["key"], "time", "id", 2, ["value"]).select(
        "id", "value"
    )
    assert dict(sums_df.collect()) == {0: 0, 1: 0, 2: 11, 3: 111, 4: 1100}


def test_trailing_sums_balance_skewed_timestamps_and_preserve_other_columns(spark):
    start = datetime(2024, 3, 1, 2, 30)
    hours = [240 if n % 3 == 0 else n // 2 for n in range(1500)]
    rows = [
        (None, start + timedelta(hours=hour), n, hour, 1)
        for n, hour in enumerate(hours)
    ]
    df = frame(
        spark, rows, "key string, time timestamp_ntz, id long, hour int, value long"
    )
    expected = [
        (*row[:4], sum(row[3] - 48 <= hour < row[3] for hour in hours)) for row in rows
    ]
    with configured(spark, MANY_PARTITIONS_CONF):
        sums_df = with_trailing_sums(
            df, ["key"], "time", "id", 2, ["value"]
        ).checkpoint()
    assert_same_rows(sums_df.collect(), expected)
    assert get_largest_partition_fraction(sums_df) < 0.2


def test_prior_rates_are_combined_without_extra_shuffle(spark, awkward_dir, capsys):
    plan = get_query_plan(prior_five_year_rates(spark, awkward_dir), capsys)
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["similar"]


def test_prior_rates_deduplicate_input_and_return_one_row_per_id(spark, tmp_path):
    columns = ("application_id", "submitted_at", "agency_id", "hit")
    rows = [
        *[(1, datetime(2020, 1, 1), 7, True)] * 2,
        (2, datetime(2020, 1, 2), None, None),
        (3, datetime(2020, 1, 3), None, False),
        (4, None, 7, True),
        # Synthetic rows that share an ID but are not exact duplicates.
        (5, datetime(2020, 1, 4), 7, False),
        (5, datetime(2020, 1, 5), 7, False),
    ]
    add_file(tmp_path, "applications", (dict(zip(columns, row)) for row in rows))
    assert_same_rows(
        prior_five_year_rates(spark, str(tmp_path)).collect(),
        [
            (1, 0, None, None, None, 0, None),
            (2, 1, 1.0, None, None, 0, None),
            (3, 2, 1.0, None, None, 0, None),
            (5, 7, 2 / 5, None, None, 3, 2 / 3),
        ],
    )


def test_grow_tree_scans_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir, capsys
):
    is_recent = in_years_before("submitted_at", datetime(2024, 1, 1), 5)
    cases_df = read_table(spark, sample_dir, "applications").filter(is_recent)
    plan = get_query_plan(grow_tree(cases_df, DEFAULT_PROFILE_SETTINGS), capsys)
    assert plan.count("ReadSchema") == 1
    assert get_scanned_columns(plan) == {
        *FEATURES,
        *SOURCES,
        "hit",
        "refused",
        "submitted_at",
    }
    assert "GreaterThanOrEqual(submitted_at,2019-01-01T00:00)" in plan
    assert plan.count("hashpartitioning") == 2


def test_grow_tree_shuffles_paths_as_strings(spark, sample_dir, capsys):
    nodes_df = grow_tree(
        read_table(spark, sample_dir, "applications"), DEFAULT_PROFILE_SETTINGS
    )
    prefix_funcs = re.findall(
        r"(\w+)\(path#\d+, [^,]+, \(?depth#", get_query_plan(nodes_df, capsys)
    )
    assert prefix_funcs == ["substring_index"]
    assert dict(nodes_df.dtypes)["path"] == "array<string>"


def test_assign_avoids_shuffle_and_prunes_columns(spark, sample_dir, capsys):
    arrivals_df = read_table(spark, sample_dir, "arrivals")
    assigned_df = assign(arrivals_df, load_active_rules(spark, sample_dir), FEATURES)
    plan = get_query_plan(assigned_df.select("application_id", "profile_id"), capsys)
    assert get_scanned_columns(plan) == {"application_id", *FEATURES}
    assert not re.search(r"\(\d+\) Exchange", plan)


def test_deduplicate_with_profile_shuffles_only_ids_and_best_matches(
    spark, sample_dir, capsys
):
    arrivals_df = read_table(spark, sample_dir, "arrivals")
    plan = get_query_plan(
        deduplicate_with_profile(arrivals_df, load_active_rules(spark, sample_dir)),
        capsys,
    )
    assert get_scanned_columns(plan) == {"application_id", *FEATURES}
    (shuffle_input,) = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert re.findall(r"(\w+)#", shuffle_input) == ["application_id", "min"]


def test_review_sample_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 100, Partial" in get_query_plan(
        review_sample(spark, sample_dir), capsys
    )


def test_large_review_sample_ranks_stratum_across_partitions(spark, sample_dir, capsys):
    expected = review_sample(spark, sample_dir, unmatched=1000).drop("weight").collect()
    with configured(spark, MANY_PARTITIONS_CONF):
        sample_df = review_sample(spark, sample_dir, unmatched=2000)
        assert re.search(
            r"windowspecdefinition\(profile_id#\w+, _part",
            get_query_plan(sample_df, capsys),
        )
        rows = sample_df.drop("weight").collect()
    assert max(row.draw_rank for row in rows) == 2000
    assert_same_rows([row for row in rows if row.draw_rank <= 1000], expected)


def test_merge_changes_deduplicates_before_join(spark, sample_dir, capsys):
    table_names = ("applications", "application_changes")
    tables = (read_table(spark, sample_dir, name) for name in table_names)
    operators = re.findall(
        r"Join|HashAggregate|Scan", get_query_plan(merge_changes(*tables), capsys)
    )
    assert operators[:4] == ["Join", "HashAggregate", "HashAggregate", "Scan"]
