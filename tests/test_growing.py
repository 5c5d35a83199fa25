"""Tests for grouping, outcome rates and profile types in the unpruned tree."""

from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from coppice import ProfileSettings, SchemaError, find_profiles, grow_tree
from coppice.defaults import DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import COUNT_COLUMNS, OutcomeCounts
from coppice.operators.banding import assign_band, quantile_cuts
from coppice.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, frame

SETTINGS = ProfileSettings(
    ("a",), 10, 20, 30, min_group_size=2, min_depth=1, source_columns=("s",)
)


def test_thresholds_are_inclusive_and_chance_takes_precedence(spark):
    groups = [
        ("on both maxima", 10, 10, 1, 10, 2, "chance", "chance"),
        ("one refusal too many", 10, 10, 1, 10, 3, "inbetween", "risk"),
        ("between the thresholds", 10, 10, 2, 10, 0, "inbetween", "risk"),
        ("on the minimum, all refused", 10, 10, 3, 10, 10, "risk", "risk"),
        ("hits unknown", 10, 0, 0, 10, 0, "inbetween", "inbetween"),
        ("refusals unknown, no hits", 10, 10, 0, 0, 0, "inbetween", "inbetween"),
        ("refusals unknown, all hits", 2, 1, 1, 0, 0, "risk", "risk"),
        ("too small", 1, 1, 1, 1, 0, None, None),
    ]
    schema = ", ".join(["name string", *(f"{name} long" for name in COUNT_COLUMNS)])
    counts = OutcomeCounts.named()
    overlapping_settings = replace(SETTINGS, risk_min_hit=10)
    classified = frame(spark, groups, schema).select(
        "*", counts.profile_type(SETTINGS), counts.profile_type(overlapping_settings)
    )
    assert_same_rows(classified.collect(), groups)


def test_null_features_are_grouped_and_null_outcomes_are_ignored(spark):
    rows = [
        (None, None, True, None),
        (None, None, True, None),
        ("x", True, None, 1),
        ("x", None, None, 0),
        ("y", True, True, 1),
    ]
    cases = frame(spark, rows, "a string, hit boolean, refused boolean, s int")
    nodes = grow_tree(cases, SETTINGS).select(
        "path", "size", "hit_rate", "refusal_rate", "source_counts", "profile_type"
    )
    assert_same_rows(
        nodes.collect(),
        [
            ([], 5, None, None, None, "inbetween"),
            ([None], 2, None, 1.0, [None], "inbetween"),
            (["x"], 2, 1.0, None, [1], "risk"),
        ],
    )


def test_similar_values_and_values_with_separators_do_not_collide(spark):
    # The last two values are synthetic and intentionally invalid UTF-8.
    values = [
        None,
        b"",
        b"/",
        b"//",
        b"%",
        b"%25",
        b"%2F",
        b"%252F",
        b"a/",
        b"a",
        b"\xe8",
        b"\xe9",
    ]
    hex_values = [None if value is None else value.hex().upper() for value in values]
    rows = [*product(hex_values, repeat=2)] * 2 + [("62", "62")]
    cases = frame(spark, rows, "a string, b string").selectExpr(
        "string(unhex(a)) AS a",
        "string(unhex(b)) AS b",
        "true AS hit",
        "true AS refused",
        "1 AS s",
    )
    nodes = grow_tree(cases, replace(SETTINGS, features=("a", "b")))
    sizes = Counter(row[:depth] for row in rows for depth in range(3))
    assert_same_rows(
        nodes.select(transform("path", F.hex), "depth", "size").collect(),
        [(list(path), len(path), size) for path, size in sizes.items() if size >= 2],
    )


def test_accepts_arbitrary_column_names_and_integer_outcomes(spark):
    schema = "size smallint, path boolean, `a.b c` string, depth int, hits int"
    cases = frame(spark, [(-3, True, "é", 1, 0)] * 2, schema)
    settings = ProfileSettings(
        ("size", "path", "a.b c"),
        10,
        20,
        30,
        2,
        hit_column="depth",
        refusal_column="hits",
    )
    actual = find_profiles(cases, settings).select(
        "path", "profile_type", "size", "source_counts"
    )
    assert_same_rows(actual.collect(), [(["-3", "True", "é"], "risk", 2, [])])


@pytest.mark.parametrize(
    "data_type", ["double", "date", "decimal(5,2)", "array<string>"]
)
def test_features_must_be_categorical(spark, data_type):
    cases = frame(spark, [], f"a {data_type}, hit boolean, s boolean")
    message = "column a is .* but must be .*; column refused is missing"
    with pytest.raises(SchemaError, match=message):
        grow_tree(cases, SETTINGS)


@pytest.mark.parametrize(
    "change",
    [
        {"min_group_size": 5, "min_depth": 2},
        {"min_group_size": 10_000},
        {"min_depth": 8},
        {"chance_max_hit": 100, "chance_max_refusal": 100},
    ],
    ids=str,
)
def test_profiles_match_brute_force(spark, awkward, awkward_dir, change):
    settings = replace(DEFAULT_PROFILE_SETTINGS, **change)
    actual = find_profiles(read_table(spark, awkward_dir, "applications"), settings)
    assert_same_rows(
        actual.select("path", "size", "hit_rate", "profile_type").collect(),
        [
            (
                list(path),
                len(rows),
                brute_force.rate(rows, "hit"),
                brute_force.classify_group(rows, settings),
            )
            for path, rows in brute_force.profiles(
                awkward["applications"], settings
            ).items()
        ],
    )


@pytest.mark.usefixtures("either_size")
def test_band_boundaries_are_exact_quantiles(spark):
    numbers = (None, -1, 5, 5, 5, 5, 2**62, 2**62 + 1, 2**62 + 2)
    df = frame(spark, zip(numbers), "v long")
    cut_points = quantile_cuts(df, "v", 4)
    assert cut_points == [5, 5, 2**62]
    assert dict(df.select("v", assign_band(col("v"), cut_points)).collect()) == {
        None: None,
        -1: 1,
        5: 1,
        2**62: 3,
        2**62 + 1: 4,
        2**62 + 2: 4,
    }
