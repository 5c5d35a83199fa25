"""Tests for the individual build steps: grow, prune, drop shallow leaves and export."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from coppice import drop_shallow_leaves, export_profiles, grow_tree, prune_tree
from coppice.defaults import FEATURES, DEFAULT_PROFILE_SETTINGS
from coppice.plans import builds, saved_trees, trees
from coppice.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, frame


def collect_node_paths(nodes_df: DataFrame) -> set[tuple]:
    paths = [tuple(node.path) for node in nodes_df.collect()]
    assert len(paths) == len(set(paths))
    return set(paths)


@pytest.mark.parametrize(("min_depth", "has_shallow"), [(3, False), (5, True)])
def test_each_step_matches_brute_force(
    spark, awkward, awkward_dir, min_depth, has_shallow
):
    settings = replace(DEFAULT_PROFILE_SETTINGS, min_depth=min_depth)
    groups = brute_force.groups(
        awkward["applications"], FEATURES, settings.min_group_size
    )
    types = {
        path: brute_force.classify_group(rows, settings)
        for path, rows in groups.items()
    }
    status_by_path = brute_force.pruning_statuses_by_path(
        types | {(): "inbetween"}, min_depth
    )

    def get_paths_with_status(*statuses: str) -> set[tuple]:
        return {path for path, status in status_by_path.items() if status in statuses}

    cases_df = read_table(spark, awkward_dir, "applications")
    pruned_df = prune_tree(grow_tree(cases_df, settings), min_depth)
    final_df = drop_shallow_leaves(pruned_df, min_depth)
    exported_df = export_profiles(final_df, settings, cases_df)

    assert bool(get_paths_with_status("shallow")) == has_shallow
    assert collect_node_paths(pruned_df) == get_paths_with_status(
        "profile", "branch", "shallow"
    )
    assert collect_node_paths(final_df) == get_paths_with_status("profile", "branch")
    assert collect_node_paths(
        exported_df.selectExpr("features.value AS path")
    ) == get_paths_with_status("profile")
    indexes = sorted(row.profile_index for row in exported_df.collect())
    assert indexes == list(range(len(indexes)))


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ([""], [""]),
        (["", "a", "ab"], []),
        (["", "a", "ab", "abc", "ad", "e"], ["", "a", "ab", "abc"]),
    ],
)
def test_drop_shallow_leaves_removes_branches_that_become_empty(spark, before, after):
    rows = [(list(path), len(path)) for path in before]
    tree_df = frame(spark, rows, "path array<string>, depth int")
    assert collect_node_paths(drop_shallow_leaves(tree_df)) == set(map(tuple, after))


def test_saved_tree_export_matches_direct_profile_build(spark, awkward_dir, tmp_path):
    tree_df = saved_trees.save_grown_tree(spark, awkward_dir)
    tree_df.write.parquet(f"{tmp_path}/saved_trees.parquet")

    exported_df = saved_trees.export_saved_tree_profiles(spark, tmp_path)

    expected_df = builds.build_profiles(spark, awkward_dir)
    common_columns = ("profile_type", "size", "hit_rate", "refusal_rate")
    assert_same_rows(
        exported_df.select("feature_values", *common_columns, "hit_counts").collect(),
        expected_df.select("path", *common_columns, "source_counts").collect(),
    )


def test_pruned_tree_drawing_is_subset_of_full_drawing(spark, awkward, awkward_dir):
    profiles = brute_force.profiles(awkward["applications"], DEFAULT_PROFILE_SETTINGS)
    retained_paths = {
        path[:depth] for path in profiles for depth in range(len(path) + 1)
    }
    nodes = trees.tree_node_numbers(spark, awkward_dir).collect()
    retained_numbers = {
        node.node_number for node in nodes if tuple(node.path) in retained_paths
    }
    full_drawing = trees.tree_drawing(spark, awkward_dir).collect()

    assert_same_rows(
        trees.pruned_tree_drawing(spark, awkward_dir).collect(),
        [node for node in full_drawing if node.node_number in retained_numbers],
    )
