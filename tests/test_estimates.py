"""Check sampling, approximate aggregations and ML models against exact results."""

import json
import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from coppice import sql_parts as sql
from coppice.defaults import FEATURES, DEFAULT_PROFILE_SETTINGS
from coppice.plans import challengers, evidence, monitoring, trees, tuning
from coppice.session import configured
from coppice.sources.schemas import TABLE_SCHEMAS
from coppice.sources.tables import read_raw_table
from tests import brute_force
from tests.awkward import text
from tests.support import add_file, assert_same_rows, run_sql

SPLIT = datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def sample_rows(sample_dir) -> list[dict]:
    return run_sql(sample_dir, "FROM applications").to_pylist()


@pytest.fixture(scope="module")
def sample_cases(sample_rows) -> dict[int, dict]:
    return {row["application_id"]: row for row in sample_rows}


def trains(case: dict) -> bool:
    return case["hit"] is not None and (case["submitted_at"] or SPLIT) < SPLIT


def office_baseline_auc(cases: dict[int, dict], holdout_cases: list[dict]) -> float:
    office_groups = brute_force.groups(filter(trains, cases.values()), ["office"], 1)
    rates = {
        path: brute_force.rate(rows, "hit") for path, rows in office_groups.items()
    }
    scored = (
        (rates.get((case["office"],), rates[()]), case["hit"]) for case in holdout_cases
    )
    return brute_force.area_under_roc(scored)


def test_approx_applicants_per_node(
    spark, sample_dir, sample_rows, awkward, awkward_dir
):
    for data_dir, rows in (
        (sample_dir, sample_rows),
        (awkward_dir, awkward["applications"]),
    ):
        nodes = brute_force.groups(
            rows, FEATURES, DEFAULT_PROFILE_SETTINGS.min_group_size
        )
        estimates = trees.approx_node_applicants(spark, data_dir).collect()
        assert len(estimates) == len(nodes) - 1
        for path, size, approx_count in estimates:
            applicant_ids = {case["applicant_id"] for case in nodes[tuple(path)]} - {
                None
            }
            assert size == len(nodes[tuple(path)])
            assert approx_count == pytest.approx(len(applicant_ids), rel=0.05)


def test_approx_handling_time_quantiles(spark, awkward_dir):
    query = f"""WITH {sql.assigned_ctes("applications")}
        SELECT office, profile_type,
            list((epoch_us(decided_at) - epoch_us(submitted_at)) // 1000000) AS seconds
        FROM assigned WHERE decided_at >= submitted_at GROUP BY ALL"""
    groups = run_sql(awkward_dir, query).to_pylist()
    exact = {
        (group["office"], group["profile_type"]): group["seconds"] for group in groups
    }

    estimates = monitoring.approx_handling_time_quantiles(spark, awkward_dir).collect()

    assert {row[:2]: row.cases for row in estimates} == {
        key: len(exact[key]) for key in exact
    }
    for row in estimates:
        times = exact[row[:2]]
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in times
            assert sum(time < value for time in times) / len(times) <= quantile + 0.001
            assert sum(time <= value for time in times) / len(times) >= quantile - 0.001


def test_preview_is_accurate_and_independent_of_partitioning(
    spark, sample_dir, sample_rows
):
    groups = brute_force.groups(sample_rows, FEATURES[:3], 1)
    preview = trees.sampled_tree_preview(spark, sample_dir).collect()
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        assert_same_rows(
            trees.sampled_tree_preview(spark, sample_dir).collect(), preview
        )

    large_group_paths = {
        path for path, rows in groups.items() if path and len(rows) >= 500
    }
    assert large_group_paths <= {tuple(row.path) for row in preview}
    for row in preview:
        rows = groups[tuple(row.path)]
        assert row.size == 10 * row.drawn_rows >= 100
        assert abs(row.size - len(rows)) <= 15 * math.sqrt(len(rows))
        if row.known_rows:
            error = abs(row.hit_rate - brute_force.rate(rows, "hit"))
            assert error <= 2 / math.sqrt(row.known_rows)


def test_preview_samples_duplicate_rows_independently(spark, tmp_path):
    add_file(tmp_path, "applications", [{"application_id": 1}] * 5000)
    assert trees.sampled_tree_preview(spark, tmp_path).first().size == pytest.approx(
        5000, rel=0.2
    )


def test_bootstrap_matches_row_level_resampling(spark, awkward, awkward_dir):
    rng = random.Random(8)
    profiles = brute_force.profiles(awkward["applications"], DEFAULT_PROFILE_SETTINGS)

    estimates = evidence.bootstrap_profile_stability(spark, awkward_dir).collect()

    assert_same_rows(
        evidence.bootstrap_profile_stability(spark, awkward_dir).collect(), estimates
    )
    assert len(estimates) == len(profiles)
    for row in estimates:
        cases = profiles[tuple(row.path)]
        resamples = (rng.choices(cases, k=row.size) for _ in range(4000))
        type_counts = Counter(
            brute_force.classify_group(sample, DEFAULT_PROFILE_SETTINGS)
            for sample in resamples
        )
        assert row.keep_chance == pytest.approx(
            type_counts[row.profile_type] / 4000, abs=0.06
        )


@pytest.mark.parametrize("min_size", [25, 1500, 10_000])
def test_greedy_feature_order_matches_brute_force(
    spark, awkward, awkward_dir, min_size
):
    rows = [row for row in awkward["applications"] if row["hit"] is not None]

    def score_order(order: list[str]) -> tuple[float, int]:
        nodes = brute_force.groups(rows, order, min_size)
        label_counts = defaultdict(Counter)
        for row in rows:
            path = tuple(text(row[name]) for name in order)
            while path not in nodes:
                path = path[:-1]
            label_counts[path][row["hit"]] += 1
        total_entropy = sum(
            n * math.log2(counts.total() / n)
            for counts in label_counts.values()
            for n in counts.values()
        )
        return total_entropy / len(rows), len(label_counts)

    order, expected = [], []
    while scores := {
        name: score_order([*order, name]) for name in FEATURES if name not in order
    }:
        min_entropy, _ = min(scores.values())
        order.append(
            next(name for name in scores if scores[name][0] <= min_entropy + 1e-9)
        )
        expected.append((len(order), order[-1], *scores[order[-1]]))

    settings = replace(DEFAULT_PROFILE_SETTINGS, min_group_size=min_size)
    assert_same_rows(
        tuning.greedy_feature_order(spark, awkward_dir, settings).collect(), expected
    )


def test_hit_model_outperforms_office_baseline(spark, sample_dir, sample_cases, caplog):
    with caplog.at_level("INFO", "coppice"):
        scores = challengers.learned_hit_scores(spark, sample_dir).collect()

    dated_cases = (case for case in sample_cases.values() if case["submitted_at"])
    holdout_cases = [case for case in dated_cases if case["submitted_at"] >= SPLIT]
    outcomes = [(case["application_id"], case["hit"]) for case in holdout_cases]
    assert_same_rows([row[:2] for row in scores], outcomes)
    assert all(0 < row.score < 1 for row in scores)
    labeled_scores = [(row.score, row.hit) for row in scores if row.hit is not None]
    auc = brute_force.area_under_roc(labeled_scores)
    assert auc >= office_baseline_auc(sample_cases, holdout_cases) + 0.03
    assert (
        abs(sum(score - hit for score, hit in labeled_scores) / len(labeled_scores))
        < 0.01
    )
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(auc)


def test_learned_tree_generalizes_to_holdout_cases(spark, sample_dir, sample_cases):
    predictions = challengers.learned_tree_profiles(spark, sample_dir).collect()
    holdout_rows = (row for row in predictions if not row.is_training)
    holdout = [
        (row.leaf_hit_rate, sample_cases[row.application_id]) for row in holdout_rows
    ]
    auc = brute_force.area_under_roc((rate, case["hit"]) for rate, case in holdout)
    assert (
        auc >= office_baseline_auc(sample_cases, [case for _, case in holdout]) - 0.01
    )


def test_learned_leaf_assignments_match_leaf_rules(
    spark, awkward, awkward_dir, tmp_path
):
    cases = {row["application_id"]: row for row in awkward["applications"]}
    predictions = challengers.learned_tree_profiles(
        spark, awkward_dir, tmp_path
    ).collect()
    leaves = read_raw_table(spark, tmp_path, "learned_leaves").collect()

    assert_same_rows(
        [row[:2] for row in predictions], [(key, trains(cases[key])) for key in cases]
    )
    assert 1 < len(leaves) <= 2 ** len(FEATURES)
    for leaf in leaves:
        matching = cases.values()
        conditions = re.findall(r"(\w+) is (one|none) of (.*?)(?: and |$)", leaf.rule)
        for name, quantifier, values in conditions:
            categories = json.loads(f"[{values}]")
            include = quantifier == "one"
            matching = [
                case for case in matching if (text(case[name]) in categories) == include
            ]
        training = list(filter(trains, matching))
        expected_stats = (
            leaf.leaf_id,
            len(training),
            brute_force.rate(training, "hit"),
        )
        assert len(training) >= DEFAULT_PROFILE_SETTINGS.min_group_size
        assert {
            row.application_id: row[2:]
            for row in predictions
            if row.leaf_id == leaf.leaf_id
        } == {case["application_id"]: expected_stats for case in matching}


def write_office_risk_cases(spark, data_dir, offices: int, cases_each: int) -> float:
    """Write cases whose risk depends only on their office, and return the office baseline AUC."""
    exprs = {
        "application_id": "id",
        "office": f"id % {offices}",
        "submitted_at": f"if(id < {offices * cases_each}, '2022-01-01', '2023-01-01')",
        "hit": f"pmod(xxhash64(id), 100) < if(id % {offices} % 4 = 0, 45, 3)",
    }
    fields = TABLE_SCHEMAS["applications"].items()
    columns = (
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in fields
    )
    cases = spark.range(offices * cases_each + 40_000).selectExpr(*columns)
    cases.write.parquet(f"{data_dir}/applications.parquet")
    rates = (
        cases.filter("year(submitted_at) = 2022")
        .groupBy("office")
        .agg(expr("avg(int(hit))"))
    )
    holdout = rates.join(
        cases.filter("year(submitted_at) = 2023").select("office", "hit"), "office"
    )
    return brute_force.area_under_roc(holdout.drop("office").collect())


def test_hit_model_handles_high_office_cardinality(spark, tmp_path):
    baseline_auc = write_office_risk_cases(
        spark, tmp_path, offices=80_000, cases_each=8
    )
    scores = (
        challengers.learned_hit_scores(spark, tmp_path).select("score", "hit").collect()
    )
    assert brute_force.area_under_roc(scores) >= baseline_auc - 0.005
    assert abs(sum(score - hit for score, hit in scores) / len(scores)) < 0.01


def test_learned_tree_handles_high_office_cardinality(spark, tmp_path):
    baseline_auc = write_office_risk_cases(spark, tmp_path, offices=4000, cases_each=40)
    predictions = challengers.learned_tree_profiles(spark, tmp_path, tmp_path).filter(
        "NOT is_training"
    )
    holdout = predictions.join(
        read_raw_table(spark, tmp_path, "applications"), "application_id"
    )
    scores = holdout.select("leaf_hit_rate", "hit").collect()
    assert brute_force.area_under_roc(scores) >= baseline_auc - 0.01
    leaf_values = read_raw_table(spark, tmp_path, "learned_leaf_values")
    assert leaf_values.select("value").distinct().count() > 3000


def test_preview_samples_duplicate_view_rows_independently(spark, tmp_path):
    add_file(tmp_path, "applications", [{"application_id": 1}] * 5000)
    spark.sql(f"CREATE DATABASE copies LOCATION '{tmp_path}/copies'")
    query = f"SELECT * FROM parquet.`{tmp_path}/applications.parquet`"
    spark.sql(f"CREATE VIEW copies.applications AS {query}")
    preview = trees.sampled_tree_preview(spark, "catalog:copies", layers=1)
    assert preview.first().size == pytest.approx(5000, rel=0.15)
