"""Tests for the saved-tree jobs, using this small hand-written forest.

1 inbetween, 100 cases            10 inbetween, root only
+- 2 risk, 60
|  +- 4 risk, 30                  20 inbetween, 9
|  +- 5 risk, 20                  +- 21 inbetween, 9
+- 3 inbetween, 40
|  +- 6 inbetween, 40
+- 7 chance, 0
"""

import pytest

from coppice.plans import saved_trees
from tests.support import assert_same_rows, write_tables

NODE_COLUMNS = (
    "node_id",
    "tree_id",
    "parent_id",
    "profile_type",
    "total_count",
    "feature_value",
)
FOREST_NODES = [
    (1, 1, None, "inbetween", 100, None),
    (2, 1, 1, "risk", 60, "work"),
    (3, 1, 1, "inbetween", 40, None),
    (4, 1, 2, "risk", 30, "web"),
    (5, 1, 2, "risk", 20, "desk"),
    (6, 1, 3, "inbetween", 40, "web"),
    (7, 1, 1, "chance", 0, "study"),
    (10, 2, None, "inbetween", 5, None),
    (20, 3, None, "inbetween", 9, None),
    (21, 3, 20, "inbetween", 9, "work"),
]


def write_nodes(data_dir, nodes):
    write_tables(
        data_dir, saved_trees=[dict(zip(NODE_COLUMNS, node)) for node in nodes]
    )
    return data_dir


def test_children_are_uniform_only_if_all_are_leaves_of_parent_type(spark, tmp_path):
    assert_same_rows(
        saved_trees.saved_tree_child_stats(
            spark, write_nodes(tmp_path, FOREST_NODES)
        ).collect(),
        [
            (1, 1, 3, 1, 100, ["chance", "inbetween", "risk"], False),
            (2, 1, 2, 2, 50, ["risk"], True),
            (3, 1, 1, 1, 40, ["inbetween"], True),
            (20, 3, 1, 1, 9, ["inbetween"], True),
        ],
    )


def test_paths_preserve_nulls_and_include_subtree_counts(spark, tmp_path):
    assert_same_rows(
        saved_trees.saved_tree_paths(
            spark, write_nodes(tmp_path, FOREST_NODES[:8])
        ).collect(),
        [
            (1, 1, 0, [1], [], 6, 4),
            (2, 1, 1, [1, 2], ["work"], 2, 2),
            (3, 1, 1, [1, 3], [None], 1, 1),
            (4, 1, 2, [1, 2, 4], ["work", "web"], 0, 1),
            (5, 1, 2, [1, 2, 5], ["work", "desk"], 0, 1),
            (6, 1, 2, [1, 3, 6], [None, "web"], 0, 1),
            (7, 1, 1, [1, 7], ["study"], 0, 1),
            (10, 2, 0, [10], [], 0, 1),
        ],
    )


def test_pruning_removes_inbetween_only_branches_and_trees(spark, tmp_path):
    pruned_df = saved_trees.prune_inbetween_leaves(
        spark, write_nodes(tmp_path, FOREST_NODES)
    )
    assert_same_rows(
        pruned_df.select("node_id", "is_leaf").collect(),
        [(1, False), (2, False), (4, True), (5, True), (7, True)],
    )


def test_shallow_leaf_filter_removes_roots_that_become_childless(spark, tmp_path):
    filtered_df = saved_trees.filter_shallow_leaves(
        spark, write_nodes(tmp_path, FOREST_NODES), min_depth=2
    )
    assert sorted(row.node_id for row in filtered_df.collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        10,
    ]


def test_audit_reports_each_fault_type(spark, tmp_path):
    # Synthetic invalid nodes.
    parent_ids = {30: 99, 31: 30, 32: 33, 33: 32, 34: 33}
    invalid_nodes = [
        (node, 1, parent, "risk", None, "x") for node, parent in parent_ids.items()
    ]
    invalid_nodes += [(22, 3, 20, "risk", 1, "study")]
    faults_df = saved_trees.audit_saved_trees(
        spark, write_nodes(tmp_path, FOREST_NODES + invalid_nodes)
    )
    assert_same_rows(
        faults_df.select("node_id", "fault").collect(),
        [(20, "overfull"), (30, "orphan"), (32, "loop"), (33, "loop")]
        + [(31, "detached"), (34, "detached")],
    )
