"""Check non-iterative pruning against the iterative reference implementation."""

import random

import pytest
from pyspark.sql.functions import col

from coppice import with_fates
from coppice.operators.sweep import sweep_variants
from tests import brute_force
from tests.support import frame

PROFILE_TYPES = ["chance", "risk", "inbetween"]

# Each character of a node key is one path element. The minimum depth is 2.
PRUNING_CASES = {
    "children of the parent's type fold into it, level after level": {
        "a": ("risk", "branch"),
        "ab": ("risk", "profile"),
        "abc": ("risk", "merged"),
        "abcd": ("risk", "merged"),
    },
    "one child of another type keeps its siblings too": {
        "a": ("inbetween", "branch"),
        "ab": ("risk", "branch"),
        "abc": ("risk", "profile"),
        "abd": ("chance", "profile"),
    },
    "a neutral sibling does not stand in the way": {
        "a": ("chance", "branch"),
        "ab": ("risk", "profile"),
        "abc": ("risk", "merged"),
        "abd": ("inbetween", "neutral"),
    },
    "a neutral node between two of one type does": {
        "a": ("risk", "branch"),
        "ab": ("risk", "branch"),
        "abc": ("inbetween", "branch"),
        "abcd": ("risk", "profile"),
    },
    "a leaf that ends up too shallow is no profile": {
        "a": ("risk", "shallow"),
        "ab": ("inbetween", "neutral"),
    },
}


def generate_random_paths(rng: random.Random) -> list[tuple]:
    paths = [()]
    for path in paths:
        if len(path) < 5:
            paths += [
                (*path, value)
                for value in rng.sample(["a", "", None], rng.randrange(4))
            ]
    return paths


def generate_random_profile_types(
    rng: random.Random, paths: list[tuple]
) -> dict[tuple, str]:
    types = {(): "inbetween"}
    for path in paths[1:]:
        types[path] = (
            types[path[:-1]] if rng.random() < 0.5 else rng.choice(PROFILE_TYPES)
        )
    return types


def test_example_trees_have_expected_pruning_statuses(spark):
    rows = [
        (name, list(path), len(path), profile_type, status)
        for name, tree in PRUNING_CASES.items()
        for path, (profile_type, status) in tree.items()
    ]
    schema = "tree string, path array<string>, depth int, profile_type string, expected string"
    pruned = with_fates(frame(spark, rows, schema), 2, by=["tree"]).collect()
    assert len(pruned) == len(rows)
    assert [node for node in pruned if node.fate != node.expected] == []


@pytest.mark.usefixtures("either_size")
def test_random_trees_match_brute_force(spark):
    rng, rows, expected = random.Random(1), [], {}
    for tree_id in range(500):
        types, min_depth = generate_random_profile_types(
            rng, generate_random_paths(rng)
        ), rng.randrange(5)
        rows += [
            (tree_id, path, len(path), profile_type, min_depth)
            for path, profile_type in types.items()
        ]
        for path, status in brute_force.pruning_statuses_by_path(
            types, min_depth
        ).items():
            expected[tree_id, path] = status
    schema = (
        "tree int, path array<string>, depth int, profile_type string, min_depth int"
    )
    pruned = with_fates(
        frame(spark, rows, schema), col("min_depth"), by=["tree"]
    ).collect()
    assert len(pruned) == len(rows)
    assert {(node.tree, tuple(node.path)): node.fate for node in pruned} == expected


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("min_depth", [0, 3])
def test_sweep_handles_more_variants_than_fit_in_one_bitmask(spark, min_depth):
    rng = random.Random(2)
    paths = max((generate_random_paths(rng) for _ in range(20)), key=len)
    variants = [generate_random_profile_types(rng, paths) for _ in range(130)]
    rows = [(path, len(path), [types[path] for types in variants]) for path in paths]
    groups = frame(spark, rows, "path array<string>, depth int, types array<string>")

    result = sweep_variants(
        groups, [col("types")[i] for i in range(len(variants))], min_depth
    )

    actual = [
        (row.variant, tuple(row.path), row.profile_type)
        for row in result.profiles.collect()
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == {
        (variant_index, path, types[path])
        for variant_index, types in enumerate(variants)
        for path, status in brute_force.pruning_statuses_by_path(
            types, min_depth
        ).items()
        if status == "profile"
    }
    assert result.roots.count() == len(variants)
    assert result.groups.count() == len(paths)
