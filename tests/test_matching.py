"""Tests for matching cases to published rules."""

import random
import re
from itertools import product

import pytest

from coppice import RuleBook, SchemaError, SettingsError, assign, assign_once
from coppice.operators.weighing import ScoringConfig, score_matches
from coppice.session import configured
from tests.awkward import text
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, checkpointed_plans, frame

RULES_SCHEMA = "profile_id long, profile_type string, features array<struct<name string, value string>>"


def make_rule_book(spark, rules: dict[int, list[tuple]], features: str) -> RuleBook:
    rows = [
        (
            rule_id,
            "risk",
            [{"name": name, "value": value} for name, value in conditions],
        )
        for rule_id, conditions in rules.items()
    ]
    return RuleBook.of_published(frame(spark, rows, RULES_SCHEMA), features)


@pytest.mark.usefixtures("either_size")
def test_assigns_most_specific_rule_using_exact_value_matching(spark):
    rules = {
        0: [],
        1: [("a", "x"), ("a", "y")],
        2: [("a", "x"), ("unknown", None)],
        3: [("b", "true")],
        4: [("a", "x")],
        5: [("b", "True"), ("a", "x")],
        6: [("a", "x"), ("b", "True")],
        7: [("a", None)],
    }
    expected = [
        ("x", True, 5, "risk", 2),
        ("x", None, 4, "risk", 1),
        ("x", None, 4, "risk", 1),
        (None, True, 7, "risk", 1),
        ("X", True, None, "inbetween", 0),
        ("", False, None, "inbetween", 0),
    ]
    cases = frame(spark, expected, "a string, b boolean")
    rule_book = make_rule_book(spark, rules, "ab")
    assert_same_rows(assign(cases, rule_book, "ab").collect(), expected)
    assert_same_rows(
        assign_once(cases, rule_book, "ab", ["a", "b"]).collect(), set(expected)
    )


def test_random_rule_assignments_match_brute_force(spark):
    rng = random.Random(4)
    features = "abcde"
    values = [0, 1, None]
    rules = {
        rule_id: [
            (name, text(rng.choice(values)))
            for name in rng.sample(features, rng.randint(2, 5))
        ]
        for rule_id in range(120)
    }
    rows = list(product(values, repeat=len(features)))
    rule_book = make_rule_book(spark, rules, features)
    assert len(rule_book.keys) > 20

    def find_best_rule(row: tuple) -> int | None:
        case = set(zip(features, map(text, row)))
        matching = [
            rule_id
            for rule_id, conditions in rules.items()
            if case.issuperset(conditions)
        ]
        return max(matching, key=lambda rule_id: len(rules[rule_id]), default=None)

    cases = frame(spark, rows, ", ".join(f"{name} int" for name in features))
    assigned = assign(cases, rule_book, features).select(*features, "profile_id")
    assert_same_rows(assigned.collect(), [(*row, find_best_rule(row)) for row in rows])


@pytest.mark.usefixtures("either_size")
def test_matches_longest_prefix_for_any_path_length(spark):
    nodes = [
        (1, []),
        (1, ["a"]),
        (1, ["a", None, "c"]),
        (1, [None, "", "c"]),
        (2, ["a"]),
    ]
    expected = [
        *[(1, ["a", None, "c", "d"], ["a", None, "c"])] * 50,
        *((1, ["a", str(i), "c"], ["a"]) for i in range(100)),
        (1, ["a", None], ["a"]),
        (1, ["a"], ["a"]),
        (1, [None, "", "c"], [None, "", "c"]),
        (1, [None, None, "c"], []),
        (1, [], []),
        (1, None, None),
        (2, ["a", None, "c"], ["a"]),
        (2, ["b", None, "c"], None),
        (None, ["a"], None),
    ]
    schema = "tree int, path array<string>"
    rule_book = RuleBook.of_paths(frame(spark, nodes, schema), ["path"], by=["tree"])
    for rows in (expected, []):
        matched = rule_book.with_best(frame(spark, rows, schema), "node")
        assert_same_rows(matched.select("tree", "path", "node.path").collect(), rows)


def test_large_tree_lookup_does_not_copy_paths_per_level(spark):
    nodes = frame(spark, [([],), (["a"],), (["a", "b"],)], "path array<string>")
    with configured(spark, LARGE_DATA_CONFIG), checkpointed_plans() as plans:
        RuleBook.of_paths(nodes, ["path"]).with_best(nodes, "node")
    slice_counts = [
        expr.count("slice(") for expr in re.findall(r"posexplode.*", "".join(plans))
    ]
    assert set(slice_counts) == {1}


def test_missing_feature_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="column b is missing"):
        assign(frame(spark, [], "a string"), make_rule_book(spark, {}, "ab"), "ab")


def test_total_score_selects_highest_qualifying_track(spark):
    expected = [
        ("chance", [], -2, "fast"),
        ("inbetween", ["unweighted"], 0, "regular"),
        ("risk", [], 4, "intensive"),
        ("chance", ["usual"], 2, "regular"),
        ("inbetween", ["minor"], 1, "regular"),
        ("inbetween", ["minor", "usual"], 5, "intensive"),
    ]
    points = {"chance": -2, "risk": 4, "usual": 4, "minor": 1}
    matches = frame(spark, expected, "profile_type string, sources array<string>")
    scored = score_matches(
        matches, ScoringConfig(points, {"intensive": 4, "fast": None, "regular": 0})
    )
    assert_same_rows(
        scored.select(*matches.columns, "score", "track").collect(), expected
    )
    with pytest.raises(SettingsError):
        ScoringConfig(points, {"fast": 2, "regular": 2})
