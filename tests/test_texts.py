"""Tests for node hashes, labels, profile descriptions and dataset fingerprints."""

import hashlib
import json
from datetime import datetime
from fractions import Fraction

from pyspark.sql.functions import col

from coppice.defaults import FEATURES, SOURCES, DEFAULT_PROFILE_SETTINGS
from coppice.functions.text import format_percent
from coppice.plans import case_data, evidence, trees, trees_sql
from coppice.sources.dataset_version import compute_content_version
from tests import brute_force
from tests.support import add_file, assert_same_rows, frame, run_sql


def format_percentage(rows: list[dict], column: str) -> str | None:
    non_null_values = [row[column] for row in rows if row[column] is not None]
    return (
        f"{Fraction(100 * sum(non_null_values), len(non_null_values)):.3f}%"
        if non_null_values
        else None
    )


def test_node_hashes_match_md5_of_standard_json(spark, awkward, awkward_dir):
    nodes = brute_force.groups(
        awkward["applications"], FEATURES, DEFAULT_PROFILE_SETTINGS.min_group_size
    )

    def hash_node(path: tuple) -> str:
        values = {name: nodes[path][0][name] for name in FEATURES[: len(path)]}
        return hashlib.md5(json.dumps(values).encode()).hexdigest()

    assert any("\U0001f600\t\n\x7f\x01" in path for path in nodes)
    expected = [
        (list(path), hash_node(path), hash_node(path[:-1]) if path else None)
        for path in nodes
    ]
    assert_same_rows(trees.tree_node_hashes(spark, awkward_dir).collect(), expected)


def test_format_percent_rounds_half_to_even(spark):
    expected = [
        (193, 1600, "12.062%"),
        (3, 64, "4.688%"),
        (1, 8000, "0.012%"),
        (0, 7, "0.000%"),
        (10**13, 10**13, "100.000%"),
        (0, 0, None),
    ]
    input_df = frame(spark, expected, "part long, whole long")
    assert (
        input_df.select("*", format_percent(col("part"), col("whole"))).collect()
        == expected
    )


def test_tree_drawing_includes_all_nodes_and_edges(
    spark, awkward, awkward_dir, tmp_path
):
    nodes = brute_force.groups(
        awkward["applications"], FEATURES, DEFAULT_PROFILE_SETTINGS.min_group_size
    )
    numbered_nodes = run_sql(
        awkward_dir, f"{trees_sql.NODE_NUMBERS} ORDER BY n.node_number"
    ).to_pylist()
    colors = {"chance": "springgreen", "inbetween": "yellow", "risk": "red"}

    root, *descendants = sorted(
        trees.tree_drawing(spark, awkward_dir, tmp_path).collect()
    )

    total_count = len(nodes[()])
    assert root == (
        0,
        None,
        None,
        total_count,
        "lightblue",
        None,
        None,
        None,
        "All applications",
    )
    for row, node in zip(descendants, numbered_nodes[1:], strict=True):
        cases = nodes[tuple(node["path"])]
        color = colors[brute_force.classify_group(cases, DEFAULT_PROFILE_SETTINGS)]
        assert row[:4] == (
            node["node_number"],
            node["parent_number"],
            node["path"][-1],
            len(cases),
        )
        assert row[4:8] == (
            color,
            color,
            format_percentage(cases, "hit"),
            format_percentage(cases, "refused"),
        )
        assert row.label.startswith(f"{row.node_number}\\n") and row.label.endswith(
            str(row.size)
        )
        assert len(row.label.splitlines()) == 1
    edges = spark.read.parquet(f"{tmp_path}/drawing_edges/snapshot=0").collect()
    assert_same_rows(
        edges,
        [(row.parent_number, row.node_number, row.fill_color) for row in descendants],
    )


def test_profile_descriptions_include_rule_rates_and_sources(
    spark, awkward, awkward_dir
):
    profiles = brute_force.profiles(awkward["applications"], DEFAULT_PROFILE_SETTINGS)
    labels = {row["source"]: row["label"] for row in awkward["hit_sources"]}

    descriptions = evidence.profile_descriptions(spark, awkward_dir).collect()

    assert len(descriptions) == len(profiles)
    for row in descriptions:
        cases = profiles[tuple(row.path)]
        hit_counts = {
            name: sum(case[name] is True for case in cases) for name in SOURCES
        }
        ranked_sources = sorted(
            filter(hit_counts.get, SOURCES), key=lambda name: -hit_counts[name]
        )
        assert row.source_labels == [labels.get(name, name) for name in ranked_sources]
        assert row.source_hits == [hit_counts[name] for name in ranked_sources]
        assert row.top_share == (
            hit_counts[ranked_sources[0]] / sum(hit_counts.values())
            if ranked_sources
            else None
        )
        rates = (format_percentage(cases, "hit"), format_percentage(cases, "refused"))
        expected_parts = (
            *FEATURES[: len(row.path)],
            *row.path,
            str(len(cases)),
            *rates,
            *row.source_labels,
        )
        assert all(part in row.description for part in expected_parts if part)


def test_content_versions_differ_for_similar_tables(spark):
    tables = [
        [],
        [("a", None)],
        [(None, "a")],
        [("a", "")],
        [("a", "b")],
        [("b", "a")],
        [("ab", "")],
        [("a", "b")] * 3,
        [("a", "b"), ("c", "d")],
        [("a", "d"), ("c", "b")],
    ]
    versions = {
        compute_content_version(frame(spark, rows, "x string, y string"))
        for rows in tables
    }
    assert len(versions) == len(tables)


def test_modified_row_changes_only_its_month_and_overall_fingerprints(spark, tmp_path):
    march_row = {"application_id": 1, "submitted_at": datetime(2021, 3, 31, 23, 59)}
    april_row = {"application_id": 2, "submitted_at": datetime(2021, 4, 1)}
    undated_row = {"application_id": 3}
    add_file(
        tmp_path / "before",
        "applications",
        [march_row, march_row, april_row, undated_row],
    )
    for rows in ([undated_row, march_row], [april_row | {"remarks": ""}, march_row]):
        add_file(tmp_path / "after", "applications", rows)

    before, after = (
        sorted(case_data.dataset_fingerprint(spark, tmp_path / name).collect())
        for name in ("before", "after")
    )

    expected_counts = [
        ("2021-03", 2, 1),
        ("2021-04", 1, 1),
        ("all", 4, 3),
        ("unknown", 1, 1),
    ]
    assert [row[:3] for row in before] == expected_counts
    assert [old.scope for old, new in zip(before, after) if old != new] == [
        "2021-04",
        "all",
    ]
