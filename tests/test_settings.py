"""Tests for settings validation, parameter serialization and set keys."""

import json
from dataclasses import replace

import pytest

from coppice import SettingsError
from coppice.defaults import FEATURES, DEFAULT_PROFILE_SETTINGS
from coppice.sources.profile_store import compute_set_key


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"features": []}, "at least one"),
        ({"features": "office"}, "list of column names"),
        ({"features": ["office", None]}, "list of column names"),
        ({"features": ["office", "sector", "office"]}, "repeats office"),
        ({"source_columns": ["a", "a"]}, "repeats a"),
        ({"risk_min_hit": 100.5}, "risk_min_hit"),
        ({"chance_max_hit": float("nan")}, "chance_max_hit"),
        ({"chance_max_refusal": None}, "chance_max_refusal"),
        ({"min_group_size": 0}, "min_group_size"),
        ({"min_depth": -1}, "min_depth"),
    ],
)
def test_rejects_invalid_settings(change, message):
    with pytest.raises(SettingsError, match=message):
        replace(DEFAULT_PROFILE_SETTINGS, **change)


def test_parameter_set_contains_the_five_stored_parameters():
    assert json.loads(DEFAULT_PROFILE_SETTINGS.parameter_set) == {
        "features_ordered": list(FEATURES),
        "chance_max_hit_percentage_threshold": 2,
        "chance_max_refusal_percentage_threshold": 8,
        "risk_min_hit_percentage_threshold": 12,
        "minimal_groupsize": 25,
    }


def test_equivalent_settings_serialize_identically():
    equivalent = replace(
        DEFAULT_PROFILE_SETTINGS, features=list(FEATURES), chance_max_hit=2.0
    )
    assert equivalent.parameter_set == DEFAULT_PROFILE_SETTINGS.parameter_set
    assert compute_set_key(equivalent, "cases", 1) == compute_set_key(
        DEFAULT_PROFILE_SETTINGS, "cases", 1
    )


def test_set_key_depends_on_settings_dataset_and_version():
    keys = {
        compute_set_key(DEFAULT_PROFILE_SETTINGS, "cases", 1),
        compute_set_key(DEFAULT_PROFILE_SETTINGS, "cases", 2),
        compute_set_key(DEFAULT_PROFILE_SETTINGS, "other", 1),
        compute_set_key(replace(DEFAULT_PROFILE_SETTINGS, min_depth=4), "cases", 1),
    }
    assert len(keys) == 4
