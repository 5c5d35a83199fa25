"""Tests for adjacency-list trees deep enough to need jump pointers (long links)."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from coppice import Forest
from coppice.operators.forest import find_broken_links
from tests import brute_force
from tests.awkward import saved_trees
from tests.support import frame

SCHEMA = "tree_id long, node_id long, parent_id long, profile_type string"


def reachable(nodes: list[dict]) -> dict[int, int | None]:
    frontier, parents = [node for node in nodes if node["parent_id"] is None], {}
    while frontier:
        parents |= {node["node_id"]: node["parent_id"] for node in frontier}
        keys = {(node["tree_id"], node["node_id"]) for node in frontier}
        frontier = [
            node for node in nodes if (node["tree_id"], node["parent_id"]) in keys
        ]
    return parents


@pytest.mark.usefixtures("either_size")
def test_deep_trees_match_brute_force(spark):
    nodes = saved_trees(random.Random(3), chain=170)
    rows = [
        (n["tree_id"], n["node_id"], n["parent_id"], n["profile_type"]) for n in nodes
    ]
    parents = reachable(nodes)
    ancestors = {node: brute_force.ancestors(node, parents) for node in parents}

    forest = Forest.resolve(frame(spark, rows, SCHEMA), keep=["profile_type"])

    assert forest.long_link_levels == 2
    nodes_df = forest.nodes.frame.withColumn("count", lit(1))
    paths = forest.trails(nodes_df, ["node_id"]).select("node_id", "trail.node_id")
    assert dict(paths.collect()) == {
        node: [*path[::-1], node] for node, path in ancestors.items()
    }
    descendant_counts = forest.gather(nodes_df, ["count"], F.sum)
    assert dict(descendant_counts.collect()) == Counter(
        node for path in ancestors.values() for node in path
    )
    types = {node["node_id"]: node["profile_type"] for node in nodes}
    statuses = forest.with_fates(3).select("node_id", "fate")
    assert dict(statuses.collect()) == brute_force.pruning_statuses(parents, types, 3)


@pytest.mark.parametrize("depth", [0, 2, 3, 8, 9, 27])
def test_resolve_reaches_full_depth_and_terminates_despite_cycle(spark, depth):
    chain = [(1, node, node - 1 if node else None) for node in range(depth + 1)]
    forest = Forest.resolve(frame(spark, [*chain, (1, -1, -2), (1, -2, -1)], SCHEMA))
    actual = forest.nodes.frame.select("node_id", "depth", "root_id").collect()
    assert sorted(actual) == [(node, node, 0) for node in range(depth + 1)]


def test_long_chain_below_cycle_is_reported_as_detached(spark):
    cycle = [(1, node, (node + 1) % 9) for node in range(9)]
    chain = [(1, node, node - 1) for node in range(9, 100)]
    orphan_subtree = [(2, 100, 0), (2, 101, 100)]
    actual = find_broken_links(
        frame(spark, [*cycle, *chain, *orphan_subtree], SCHEMA)
    ).select("node_id", "fault")
    assert dict(actual.collect()) == (
        dict.fromkeys(range(102), "detached")
        | dict.fromkeys(range(9), "loop")
        | {100: "orphan"}
    )
