"""Tests for publishing, activating and rebuilding profile sets."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from time import sleep

import pytest
from pyspark.sql.functions import array, lit, struct

from coppice import SettingsError
from coppice.cli import main
from coppice.defaults import DEFAULT_PROFILE_SETTINGS
from coppice.operators.pruning import find_profiles
from coppice.operators.publishing import (
    publish_set,
    publish_sets,
    rebuild_set,
    rebuild_sets,
)
from coppice.operators.tree import count_groups_for_builds
from coppice.plans import assignment, builds, published, releasing, releasing_sql
from coppice.session import PROFILE_STORE, configured
from coppice.sources.profile_store import ProfileStore
from coppice.sources.tables import read_raw_table
from coppice.streaming import arrivals, arrivals_sql
from coppice.streaming.runner import Pace, await_available_input
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    checkpointed_plans,
    profile,
    stopped_before,
    write_tables,
)

SINGLE_FEATURE_CONFIG = replace(
    DEFAULT_PROFILE_SETTINGS, features=("purpose",), min_depth=1
)


def make_arrival(application_id: int) -> dict:
    timestamps = dict.fromkeys(("submitted_at", "received_at"), datetime(2025, 1, 1))
    return {"application_id": application_id, "purpose": "work", **timestamps}


@pytest.fixture
def data_dir(tmp_path):
    """Write input tables whose latest, future-dated profile set labels a risk group as chance."""
    write_tables(
        tmp_path / "in",
        published_profiles=[profile(1, "chance", datetime(2200, 1, 1), purpose="work")],
        applications=[
            {"purpose": "work", "hit": True, "refused": False, "src_2": False}
        ]
        * 25,
        dataset_versions=[{"version": 4}],
        arrivals=[make_arrival(1), make_arrival(2)],
        decisions=[{"decision_id": 1, "application_id": 2}],
    )
    return str(tmp_path / "in")


def test_publish_appends_to_store_table_at_existing_location(spark, data_dir, tmp_path):
    def publish(settings, output_dir=None):
        return builds.publish_profile_set(
            spark, data_dir, output_dir, settings=settings, store_table="two_sets"
        )

    for settings in (DEFAULT_PROFILE_SETTINGS, SINGLE_FEATURE_CONFIG):
        assert publish(settings).first().parameter_set == settings.parameter_set
    stored_df = (
        spark.table("two_sets").orderBy("created_at").select("profile_id", "min_depth")
    )
    assert stored_df.collect() == [(1, None), (2, 3), (3, 1)]
    with pytest.raises(SettingsError, match="two_sets is kept in"):
        publish(DEFAULT_PROFILE_SETTINGS, tmp_path)


def test_jobs_and_reports_use_newly_published_set(spark, data_dir, tmp_path):
    main(["publish-profile-set", data_dir, "--store-table", "in_force"])
    with configured(spark, {PROFILE_STORE: "in_force"}):
        rows = assignment.reassign_open_applications(spark, data_dir).collect()
        diff_df = published.profile_set_diff(spark, data_dir).select(
            "profile_id", "change_kind"
        )
    assert sorted(rows) == [
        (1, True, "chance", 2, "risk"),
        (2, False, "chance", 1, "chance"),
    ]
    assert sorted(diff_df.collect()) == [(1, "removed"), (2, "added")]
    with configured(spark, {PROFILE_STORE: "mistyped"}), pytest.raises(
        FileNotFoundError
    ):
        published.profile_set_diff(spark, data_dir)


def test_running_stream_uses_new_set_and_preserves_existing_assignments(
    spark, data_dir, tmp_path
):
    ProfileStore.open(spark, None, "live_sets").start_from(data_dir)
    with configured(spark, {PROFILE_STORE: "live_sets"}), ThreadPoolExecutor() as pool:
        trigger = Pace(interval="0 seconds")
        future = pool.submit(
            arrivals.assign_profiles_stream, spark, data_dir, tmp_path, trigger
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            await_available_input(query)
            builds.publish_profile_set(spark, data_dir)
            add_file(data_dir, "arrivals", [make_arrival(1), make_arrival(3)])
            await_available_input(query)
        finally:
            query.stop()
    assigned_df = future.result().select("application_id", "profile_type")
    assert sorted(assigned_df.collect()) == [(1, "chance"), (2, "chance"), (3, "risk")]


def test_interrupted_release_resumes_without_duplicate_set(
    spark, awkward_dir, tmp_path
):
    with stopped_before("standing_assignments/changes=1"):
        releasing.activate_profile_set(spark, awkward_dir, tmp_path)
    for _ in range(2):
        result = releasing.activate_profile_set(spark, awkward_dir, tmp_path)
        assert_matches_sql(result, awkward_dir, releasing_sql.ASSIGNMENTS_AFTER_RELEASE)
    assert len(list(tmp_path.glob("profile_store/set_key=*"))) == 2


def test_empty_build_leaves_active_set_unchanged(spark, data_dir):
    strict_settings = replace(DEFAULT_PROFILE_SETTINGS, min_group_size=26)
    result = releasing.activate_profile_set(spark, data_dir, settings=strict_settings)
    assert [row.profile_type for row in result.collect()] == ["chance"] * 2


def test_replay_resumes_after_interruption(spark, awkward_dir, tmp_path):
    with stopped_before("replayed_arrivals/period-2"):
        arrivals.stream_across_releases(spark, awkward_dir, tmp_path)
    result = arrivals.stream_across_releases(spark, awkward_dir, tmp_path)
    assert_matches_sql(result, awkward_dir, arrivals_sql.ASSIGNMENTS_ON_RECEIPT)


def test_rebuilds_set_from_provenance_only(spark, data_dir, tmp_path):
    store = ProfileStore.open(spark, tmp_path)
    settings = replace(
        SINGLE_FEATURE_CONFIG, hit_column="src_2", source_columns=("src_2", "src_5")
    )
    key = publish_set(store, data_dir, "applications", settings)
    (rebuilt,) = rebuild_set(store, key).collect()
    assert (rebuilt.outcome, rebuilt.rebuilt) == (
        "reproduced",
        ("chance", 25, 0, 0, [0, None]),
    )

    # Synthetic edits to the stored set.
    edited_df = store.read(key).withColumn("size", lit(26))
    fake_features = array(
        struct(lit("purpose").alias("name"), lit("visit").alias("value"))
    )
    store.add(
        "edited", edited_df.union(edited_df.withColumn("features", fake_features))
    )
    result = releasing.reproduce_stored_sets(
        spark, "not read", tmp_path, set_keys=["edited"]
    )
    assert [(row.path, row.reproduced) for row in result.collect()] == [
        (["work"], False)
    ]
    diff_df = read_raw_table(spark, tmp_path, "reproduction_differences").select(
        "path", "outcome"
    )
    assert sorted(diff_df.collect()) == [(["visit"], "missing"), (["work"], "changed")]

    add_file(data_dir, "dataset_versions", [{"version": 5}])
    with pytest.raises(
        FileNotFoundError, match="version 4 of applications cannot be read"
    ):
        rebuild_set(store, key)
    with pytest.raises(SettingsError, match="has no set unknown"):
        rebuild_set(store, "unknown")


def test_publish_and_rebuild_each_scan_cases_once(spark, data_dir):
    with checkpointed_plans() as plans:
        result = releasing.reproduce_stored_sets(spark, data_dir)
    assert sum("ReadSchema: struct<purpose" in plan for plan in plans) == 2
    assert_matches_sql(result, data_dir, releasing_sql.REPRODUCED_PROFILES)


def test_shared_aggregation_matches_individual_builds(spark, awkward_dir):
    cases_df = read_raw_table(spark, awkward_dir, "applications")
    overrides = {
        "hit_column": "src_8",
        "refusal_column": "hit",
        "source_columns": ("src_2", "hit"),
    }
    custom_settings = replace(
        DEFAULT_PROFILE_SETTINGS, min_group_size=5, min_depth=0, **overrides
    )
    counts = count_groups_for_builds(
        cases_df, [DEFAULT_PROFILE_SETTINGS, SINGLE_FEATURE_CONFIG, custom_settings]
    )
    assert list(counts) == [DEFAULT_PROFILE_SETTINGS, custom_settings]
    for settings, groups in counts.items():
        actual = find_profiles(cases_df, settings, counted=groups)
        expected = find_profiles(cases_df, settings)
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual.collect(), expected.collect())


def test_sets_from_different_datasets_are_aggregated_separately(
    spark, data_dir, tmp_path
):
    visit_cases = [{"purpose": "visit", "hit": False, "refused": False}] * 30
    write_tables(
        tmp_path / "other", applications=visit_cases, dataset_versions=[{"version": 4}]
    )
    store = ProfileStore.open(spark, tmp_path)
    first_config, *other_configs = (
        replace(SINGLE_FEATURE_CONFIG, min_group_size=size) for size in (25, 26, 27)
    )
    keys = publish_sets(store, data_dir, "applications", [first_config])
    keys += publish_sets(store, str(tmp_path / "other"), "applications", other_configs)
    rebuilt = rebuild_sets(store, keys).select("path", "outcome").collect()
    assert sorted(rebuilt) == [
        *[(["visit"], "reproduced")] * 2,
        (["work"], "reproduced"),
    ]
