"""Tests for batch job outputs, recovery after interruption and idempotency."""

import json
import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from coppice import SettingsError
from coppice.defaults import FEATURES, SOURCES, DEFAULT_PROFILE_SETTINGS
from coppice.operators.incremental import GroupStatistics
from coppice.plans import (
    assignment,
    assignment_sql,
    builds,
    builds_sql,
    case_data,
    case_data_sql,
    corrections,
    corrections_sql,
    saved_trees,
    trees,
)
from coppice.session import PROFILE_STORE, configured
from coppice.sources.folders import Folder
from coppice.sources.outputs import VersionedTable
from coppice.sources.schemas import TABLE_SCHEMAS
from coppice.sources.tables import read_raw_table, read_table
from tests import brute_force
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    stopped_before,
    write_tables,
)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_build_from_catalog_records_provenance(spark, awkward_dir, tmp_path, caplog):
    spark.sql(f"CREATE DATABASE office LOCATION '{tmp_path}/office'")
    cases = read_table(spark, awkward_dir, "applications")
    cases.write.saveAsTable("office.claims")
    read_table(spark, awkward_dir, "dataset_versions").write.saveAsTable(
        "office.claims_versions"
    )

    with caplog.at_level(logging.INFO, "coppice"):
        builds.build_profiles(spark, "catalog:office", tmp_path, dataset="claims")

    assert f"claims at version 11, with {cases.count()} rows" in caplog.text
    stored = read_raw_table(spark, tmp_path, "profiles")
    provenance = stored.select(
        "parameter_set", "dataset", "dataset_version", "created_at"
    )
    (provenance_row,) = provenance.distinct().collect()
    assert provenance_row[:3] == (DEFAULT_PROFILE_SETTINGS.parameter_set, "claims", 11)

    strict_settings = replace(DEFAULT_PROFILE_SETTINGS, min_group_size=10**6)
    builds.build_profiles(spark, awkward_dir, tmp_path, settings=strict_settings)
    empty_profiles = read_raw_table(spark, tmp_path, "profiles")
    assert empty_profiles.isEmpty() and empty_profiles.schema == stored.schema


def test_publish_is_atomic_and_idempotent(spark, awkward, awkward_dir, tmp_path):
    def publish():
        return builds.publish_profile_set(
            spark, awkward_dir, tmp_path, store_table="rule_store"
        )

    existing = read_table(spark, awkward_dir, "published_profiles")
    with stopped_before(
        builds.compute_set_key(DEFAULT_PROFILE_SETTINGS, "applications", 11)
    ):
        publish()
    stored = spark.table("rule_store").select(*existing.columns)
    assert_same_rows(stored.collect(), existing.collect())

    published = sorted(publish().collect())
    assert sorted(publish().collect()) == published
    ids = [row.profile_id for row in spark.table("rule_store").collect()]
    assert len(ids) == len(set(ids)) == existing.count() + len(published)

    profiles = brute_force.profiles(awkward["applications"], DEFAULT_PROFILE_SETTINGS)

    def sort_key(path: tuple) -> tuple:
        values = (profiles[path][0][name] for name in FEATURES[: len(path)])
        return len(path), [(value is not None, value) for value in values]

    assert len(published) == len(profiles)
    for index, (row, path) in enumerate(zip(published, sorted(profiles, key=sort_key))):
        cases = profiles[path]
        assert (row.profile_index, row.size) == (index, len(cases))
        assert row.features == dict(zip(FEATURES, path))
        assert row.hit_percentage == brute_force.rate(cases, "hit")
        assert row.refusal_percentage == brute_force.rate(cases, "refused")
        counts = {name: sum(case[name] is True for case in cases) for name in SOURCES}
        assert row.hit_counts == counts | {"src_8": None}
    assert {row[-4:] for row in published} == {
        (
            published[0].created_at,
            DEFAULT_PROFILE_SETTINGS.parameter_set,
            "applications",
            11,
        )
    }

    with configured(spark, {PROFILE_STORE: "rule_store"}):
        assignment.assign_profiles(spark, awkward_dir, tmp_path)
    matched = (
        read_raw_table(spark, tmp_path, "assignments").filter("depth > 0").collect()
    )
    assert {row.set_created_at for row in matched} == {published[0].created_at}
    assert {row.profile_id for row in matched} <= set(sorted(ids)[-len(published) :])


def test_publish_succeeds_without_existing_profile_sets(spark, awkward, tmp_path):
    add_file(tmp_path, "applications", awkward["applications"])
    published = builds.publish_profile_set(spark, tmp_path, store_table="first_rules")
    ids = sorted(row.profile_id for row in spark.table("first_rules").collect())
    assert ids and ids == list(range(1, published.count() + 1))


def test_validation_supports_views(spark, awkward_dir, tmp_path):
    spark.sql(f"CREATE DATABASE views LOCATION '{tmp_path}/views'")
    query = f"SELECT * FROM parquet.`{awkward_dir}/applications.parquet`"
    union_query = (
        f"{query} WHERE application_id < 0 UNION ALL {query} WHERE application_id >= 0"
    )
    spark.sql(f"CREATE VIEW views.applications AS {union_query}")
    errors = case_data.validate_applications(spark, "catalog:views")
    assert_matches_sql(errors, awkward_dir, case_data_sql.APPLICATION_ERRORS)


def test_prepared_cases_are_overwritten_and_used_as_build_input(
    spark, awkward_dir, tmp_path
):
    case_data.prepare_case_dataset(
        spark, awkward_dir, tmp_path, window_end=date(2024, 2, 29)
    )
    cases = case_data.prepare_case_dataset(spark, awkward_dir, tmp_path).collect()
    profiles = builds.build_profiles(spark, tmp_path, dataset="cases").collect()
    expected = brute_force.profiles(
        [case.asDict() for case in cases], DEFAULT_PROFILE_SETTINGS
    )
    sizes = {path: len(rows) for path, rows in expected.items()}
    assert {tuple(row.path): row.size for row in profiles} == sizes
    assert {row.dataset_version for row in profiles} == {1}


def test_refresh_resumes_after_last_completed_stage(spark, awkward_dir, tmp_path):
    with stopped_before("set_key="):
        builds.profiles_from_raw_feeds(spark, awkward_dir, tmp_path)
    result = builds.profiles_from_raw_feeds(
        spark, "no feeds are needed any more", tmp_path
    )
    assert_matches_sql(result, awkward_dir, builds_sql.PROFILES_OF_PREPARED_CASES)

    files_before = list_parquet_files(tmp_path)
    builds.profiles_from_raw_feeds(spark, awkward_dir, tmp_path)
    assert list_parquet_files(tmp_path) == files_before


def test_backfill_skips_completed_dates(spark, awkward_dir, tmp_path, caplog):
    with stopped_before("as_of=2023-01-01"):
        builds.backfill_quarterly_profiles(spark, awkward_dir, tmp_path)
    with caplog.at_level(logging.INFO, "coppice"):
        result = builds.backfill_quarterly_profiles(spark, awkward_dir, tmp_path)
    assert "building 5 of 8 dates" in caplog.text
    assert_matches_sql(result, awkward_dir, builds_sql.QUARTERLY_PROFILES)


@pytest.mark.parametrize(
    "job", [builds.backfill_quarterly_profiles, corrections.refresh_tree_incrementally]
)
def test_resume_rejects_changed_settings(spark, empty_dir, tmp_path, job):
    job(spark, empty_dir, tmp_path)
    with pytest.raises(SettingsError, match="was started with other settings"):
        job(
            spark,
            empty_dir,
            tmp_path,
            settings=replace(DEFAULT_PROFILE_SETTINGS, features=FEATURES[::-1]),
        )


def test_parameter_sets_are_built_in_batches_or_rejected(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(builds, "_SETS_PER_PASS", 3)
    result = builds.profiles_per_parameter_set(spark, awkward_dir, tmp_path)
    assert_matches_sql(result, awkward_dir, builds_sql.PROFILES_PER_PARAMETER_SET)

    reasons = dict(read_raw_table(spark, tmp_path, "rejected_parameter_sets").collect())
    assert sorted(reasons) == list(range(5, 14))
    assert "unknown hit" in reasons[9]
    stored = (
        read_raw_table(spark, tmp_path, "parameter_set_profiles")
        .filter("set_id = 4")
        .first()
    )
    assert json.loads(stored.parameter_set)["features_ordered"] == ["office"]


def test_validation_splits_input_without_dropping_rows(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "coppice"):
        case_data.validate_applications(spark, awkward_dir, tmp_path)
    applications = read_table(spark, awkward_dir, "applications")
    valid = read_raw_table(spark, tmp_path, "checked_applications")
    quarantined = read_raw_table(spark, tmp_path, "quarantined_applications")
    stored = valid.union(quarantined).select(*applications.columns)
    assert_same_rows(stored.collect(), applications.collect())
    assert not any(row.faults for row in valid.collect())
    assert all(row.faults for row in quarantined.collect())
    assert f"{applications.count()} rows: {valid.count()} checked" in caplog.text


def test_interrupted_merge_preserves_previous_snapshot(
    spark, awkward_dir, empty_dir, tmp_path
):
    merged = corrections.merge_application_changes(spark, awkward_dir, tmp_path)
    with stopped_before("snapshot=1"):
        corrections.merge_application_changes(spark, empty_dir, tmp_path)
    stored = read_raw_table(spark, tmp_path, "merged_applications")
    assert stored.columns == [*TABLE_SCHEMAS["applications"], "change_id"]
    assert stored.count() == merged.count() > 0


def test_commits_resume_from_last_complete_version(spark, awkward_dir, tmp_path):
    mid_july = date(2025, 7, 15)
    initial_history = corrections.commit_dataset_versions(
        spark, awkward_dir, tmp_path, before=mid_july
    )
    assert sorted(row.version for row in initial_history.collect()) == [11, 12]
    with stopped_before("changes=15"):
        corrections.commit_dataset_versions(spark, awkward_dir, tmp_path)
    history = corrections.commit_dataset_versions(spark, awkward_dir, tmp_path)
    assert_matches_sql(history, awkward_dir, corrections_sql.VERSION_HISTORY)

    files_before = list_parquet_files(tmp_path)
    corrections.commit_dataset_versions(spark, awkward_dir, tmp_path)
    assert list_parquet_files(tmp_path) == files_before
    table = VersionedTable(
        Folder(spark, tmp_path / "versioned_applications"), ["application_id"]
    )
    for entry in history.collect():
        totals = (
            table.read(entry.version).selectExpr("count(*)", "count_if(hit)").first()
        )
        assert totals == (entry.cases, entry.hits)


def test_late_corrections_apply_to_next_version_unless_superseded(spark, tmp_path):
    def commit(*changes):
        columns = ("change_id", "application_id", "change_type", "changed_at")
        add_file(
            tmp_path,
            "application_changes",
            [dict(zip(columns, row)) for row in changes],
        )
        history = corrections.commit_dataset_versions(spark, tmp_path, tmp_path / "out")
        return sorted(
            history.select("version", "month_start", "cases", "deleted").collect()
        )

    write_tables(
        tmp_path, applications=[{"application_id": case_id} for case_id in range(4)]
    )
    july_history = commit((1, 0, "upsert", datetime(2025, 7, 20)))
    assert july_history == [(0, None, 4, 0), (1, date(2025, 7, 1), 4, 0)]

    superseded, late = (
        (2 + case_id, case_id, "delete", datetime(2025, 7, 10)) for case_id in (0, 1)
    )
    august_history = commit(superseded, late, (4, 2, "upsert", datetime(2025, 8, 1)))
    assert august_history == [*july_history, (2, date(2025, 8, 1), 3, 1)]

    late_only_history = commit((5, 3, "delete", datetime(2025, 6, 1)))
    assert (
        late_only_history == [*august_history, (3, date(2025, 8, 1), 2, 1)] == commit()
    )


def test_statistics_are_independent_of_correction_batching(
    spark, awkward_dir, tmp_path
):
    changes = read_table(spark, awkward_dir, "application_changes")
    statistics = GroupStatistics(
        Folder(spark, tmp_path / "group_statistics"), DEFAULT_PROFILE_SETTINGS
    )
    statistics.start_from(read_table(spark, awkward_dir, "applications"))
    statistics.apply(changes.filter("change_id > 600"))
    with stopped_before("groups/changes=2"):
        statistics.apply(changes.filter("change_id BETWEEN 300 AND 700"))

    result = corrections.refresh_tree_incrementally(spark, awkward_dir, tmp_path)
    assert_matches_sql(result, awkward_dir, corrections_sql.REFRESHED_NODES)
    files_before = list_parquet_files(tmp_path)
    statistics.apply(changes.filter("change_id < 400"))
    assert list_parquet_files(tmp_path) == files_before


def test_reassignment_is_idempotent(spark, awkward_dir, tmp_path):
    assignment.reassign_open_applications(spark, awkward_dir, tmp_path)
    rerun = assignment.reassign_open_applications(spark, awkward_dir, tmp_path)
    assert_matches_sql(rerun, awkward_dir, assignment_sql.CURRENT_ASSIGNMENTS)
    assert spark.read.parquet(f"{tmp_path}/standing_assignments/changes=2").isEmpty()


def test_pruning_preserves_retained_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    statuses = saved_trees.prune_saved_trees(spark, awkward_dir, tmp_path)
    pruned = read_raw_table(spark, tmp_path, "pruned_trees")
    assert pruned.exceptAll(read_table(spark, awkward_dir, "saved_trees")).isEmpty()
    pruned.write.parquet(f"{tmp_path}/saved_trees.parquet")
    rerun = saved_trees.prune_saved_trees(spark, tmp_path)
    assert_same_rows(
        rerun.collect(), statuses.filter("fate IN ('branch', 'leaf')").collect()
    )


def test_stored_trees_include_parameters_and_cut_points(
    spark, awkward, awkward_dir, tmp_path
):
    trees.tree_nodes(spark, awkward_dir, tmp_path)
    assert (
        read_raw_table(spark, tmp_path, "tree_nodes").first().parameter_set
        == DEFAULT_PROFILE_SETTINGS.parameter_set
    )

    trees.banded_feature_tree(spark, awkward_dir, tmp_path)
    funds = sorted(
        v for row in awkward["applications"] if (v := row["declared_funds"]) is not None
    )
    quartiles = [funds[(len(funds) * k - 1) // 4] for k in (1, 2, 3)]
    assert (
        read_raw_table(spark, tmp_path, "banded_tree").first().cut_points == quartiles
    )
