"""Compare every job that has an exact result against its reference SQL query."""

import pytest

from coppice.cli import discover_jobs
from coppice.plans import (
    assignment,
    assignment_sql,
    audits,
    audits_sql,
    builds,
    builds_sql,
    case_data,
    case_data_sql,
    corrections,
    corrections_sql,
    evidence,
    evidence_sql,
    feeds,
    feeds_sql,
    follow_up,
    follow_up_sql,
    monitoring,
    monitoring_sql,
    published,
    published_sql,
    releasing,
    releasing_sql,
    saved_trees,
    saved_trees_sql,
    trees,
    trees_sql,
    tuning,
    tuning_sql,
)
from coppice.session import configured
from coppice.streaming import arrivals, arrivals_sql, outcomes, outcomes_sql
from tests.support import LARGE_DATA_CONFIG, assert_matches_sql

REFERENCE_SQL = {
    builds.build_profiles: builds_sql.PROFILES,
    releasing.activate_profile_set: releasing_sql.ASSIGNMENTS_AFTER_RELEASE,
    releasing.reproduce_stored_sets: releasing_sql.REPRODUCED_PROFILES,
    releasing.audit_published_profiles: releasing_sql.PROFILE_ERRORS,
    releasing.release_effect_on_refusals: releasing_sql.REFUSALS_AROUND_RELEASES,
    builds.profiles_from_raw_feeds: builds_sql.PROFILES_OF_PREPARED_CASES,
    builds.rebuild_and_assign: builds_sql.FRESH_ASSIGNMENTS,
    builds.profiles_per_parameter_set: builds_sql.PROFILES_PER_PARAMETER_SET,
    builds.backfill_quarterly_profiles: builds_sql.QUARTERLY_PROFILES,
    case_data.prepare_case_dataset: case_data_sql.PREPARED_CASES,
    case_data.validate_applications: case_data_sql.APPLICATION_ERRORS,
    case_data.ingest_intake_messages: case_data_sql.MESSAGE_STATUSES,
    feeds.audit_decisions: feeds_sql.INVALID_DECISIONS,
    feeds.hit_source_health: feeds_sql.DELIVERIES_PER_SOURCE,
    corrections.merge_application_changes: corrections_sql.MERGED_APPLICATIONS,
    corrections.commit_dataset_versions: corrections_sql.VERSION_HISTORY,
    corrections.profiles_at_earlier_version: corrections_sql.EARLIER_PROFILES,
    corrections.refresh_tree_incrementally: corrections_sql.REFRESHED_NODES,
    trees.tree_nodes: trees_sql.TREE_NODES,
    trees.tree_node_numbers: trees_sql.NODE_NUMBERS,
    trees.undersized_groups: trees_sql.UNDERSIZED_GROUPS,
    trees.tree_node_fates: trees_sql.NODE_FATES,
    trees.pruning_summary: trees_sql.PRUNING_SUMMARY,
    trees.banded_feature_tree: trees_sql.BANDED_TREE,
    trees.shrunk_node_rates: trees_sql.SHRUNK_RATES,
    saved_trees.save_grown_tree: saved_trees_sql.GROWN_TREE,
    saved_trees.audit_saved_trees: saved_trees_sql.TREE_ERRORS,
    saved_trees.saved_tree_child_stats: saved_trees_sql.CHILD_STATISTICS,
    saved_trees.saved_tree_paths: saved_trees_sql.NODE_PATHS,
    saved_trees.prune_inbetween_leaves: saved_trees_sql.WITHOUT_NEUTRAL_SUBTREES,
    saved_trees.filter_shallow_leaves: saved_trees_sql.WITHOUT_SHALLOW_LEAVES,
    saved_trees.prune_saved_trees: saved_trees_sql.NODE_PRUNING_STATUSES,
    saved_trees.export_saved_tree_profiles: saved_trees_sql.EXPORTED_PROFILES,
    saved_trees.absorbed_nodes: saved_trees_sql.ABSORBED_NODES,
    assignment.assign_profiles: assignment_sql.ASSIGNMENTS,
    assignment.assign_as_of_submission: assignment_sql.ASSIGNMENTS_AT_SUBMISSION,
    assignment.reassign_open_applications: assignment_sql.CURRENT_ASSIGNMENTS,
    assignment.explain_assignments: assignment_sql.EXPLANATIONS,
    assignment.match_arrivals_to_sources: assignment_sql.SOURCE_MATCHES,
    assignment.weigh_handling_tracks: assignment_sql.HANDLING_TRACKS,
    assignment.review_sample: assignment_sql.WEIGHTED_SAMPLE,
    published.profile_sets_by_parameters: published_sql.SETS_BY_PARAMETERS,
    published.profile_set_diff: published_sql.SET_DIFFERENCES,
    published.profile_lifetimes: published_sql.RULE_LIFETIMES,
    published.profile_overlaps: published_sql.OVERLAPPING_PROFILES,
    published.profile_usage: published_sql.USAGE_PER_PROFILE,
    published.assignment_migration: published_sql.MIGRATIONS,
    published.candidate_set_impact: published_sql.CANDIDATE_IMPACT,
    published.recheck_active_profiles: published_sql.RECHECKED_PROFILES,
    monitoring.profile_coverage: monitoring_sql.COVERAGE,
    monitoring.open_workload_by_day: monitoring_sql.OPEN_WORKLOAD,
    monitoring.approx_frequent_unmatched: monitoring_sql.FREQUENT_UNMATCHED,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    follow_up.hits_after_approval: follow_up_sql.HITS_AFTER_APPROVAL,
    follow_up.realised_outcomes_by_type: follow_up_sql.REALISED_OUTCOMES,
    follow_up.realised_outcomes_by_track: follow_up_sql.OUTCOMES_PER_TRACK,
    follow_up.hit_maturity_curve: follow_up_sql.HIT_MATURITY,
    follow_up.prior_five_year_rates: follow_up_sql.PRIOR_RATES,
    tuning.threshold_grid: tuning_sql.THRESHOLD_GRID,
    tuning.tune_risk_threshold: tuning_sql.LOWEST_FITTING_THRESHOLDS,
    tuning.feature_ablation: tuning_sql.FEATURE_ABLATION,
    tuning.source_ablation: tuning_sql.SOURCE_ABLATION,
    evidence.profile_rate_intervals: evidence_sql.RATE_INTERVALS,
    evidence.profile_concentration: evidence_sql.CONCENTRATION,
    evidence.missed_risk_groups: evidence_sql.MISSED_RISK_GROUPS,
    evidence.backtest_profiles: evidence_sql.BACKTEST,
    evidence.cross_validate_profiles: evidence_sql.CROSS_VALIDATION,
    audits.audit_group_disparity: audits_sql.GROUP_DISPARITY,
    audits.feature_associations: audits_sql.ASSOCIATIONS,
    audits.feature_value_census: audits_sql.FEATURE_VALUE_STATS,
    audits.single_feature_flips: audits_sql.FEATURE_FLIPS,
    arrivals.assign_profiles_stream: arrivals_sql.STREAMED_ASSIGNMENTS,
    arrivals.stream_across_releases: arrivals_sql.ASSIGNMENTS_ON_RECEIPT,
    arrivals.stream_daily_type_counts: arrivals_sql.DAILY_TYPE_COUNTS,
    arrivals.stream_application_status: arrivals_sql.APPLICATION_STATUS,
    arrivals.stream_intake_assignment: arrivals_sql.INTAKE_ASSIGNMENTS,
    outcomes.stream_tree_nodes: outcomes_sql.STREAMED_NODES,
    outcomes.stream_hits_after_approval: outcomes_sql.APPROVAL_HIT_PAIRS,
}

# Together, these jobs cover every operator that has a separate code path for large tables.
SIZE_DEPENDENT = [
    builds.profiles_from_raw_feeds,
    builds.rebuild_and_assign,
    case_data.validate_applications,
    case_data.ingest_intake_messages,
    trees.tree_node_numbers,
    assignment.assign_as_of_submission,
    assignment.match_arrivals_to_sources,
    published.profile_overlaps,
    releasing.release_effect_on_refusals,
    follow_up.hits_after_approval,
    follow_up.prior_five_year_rates,
    evidence.profile_concentration,
    tuning.source_ablation,
]

# These jobs return rows even on empty input: the root node, a table summary or the fixed factors.
EMPTY_INPUT_ROW_COUNTS = {
    trees.tree_drawing: 1,
    trees.tree_node_hashes: 1,
    case_data.dataset_fingerprint: 1,
    follow_up.fit_score_weights: 3,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize("job", SIZE_DEPENDENT)
def test_matches_sql_with_hot_key_splitting_and_no_broadcasts(spark, awkward_dir, job):
    with configured(spark, LARGE_DATA_CONFIG):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize("job", discover_jobs().values())
def test_handles_empty_tables(spark, empty_dir, job):
    result_df = job(spark, empty_dir)
    if job in REFERENCE_SQL:
        assert_matches_sql(result_df, empty_dir, REFERENCE_SQL[job])
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
