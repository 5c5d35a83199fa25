"""Tests for reports on three published sets and a few applications, with hand-computed results.

February   1 study: chance   2 work: risk
April      3 study: chance   4 work: chance
June       5 work: risk      6 work by web: chance   7 work: risk, duplicate of 5
"""

from datetime import date

import pytest

from coppice.plans import assignment, audits, monitoring, published
from tests.support import assert_same_rows, profile, write_tables
from tests.test_by_hand import HIT_SOURCES, make_arrival, day, make_report

PROFILE_SETS = [
    profile(1, "chance", day(2), purpose="study"),
    profile(2, "risk", day(2), purpose="work"),
    profile(3, "chance", day(4), purpose="study"),
    profile(4, "chance", day(4), purpose="work"),
    profile(5, "risk", day(6), purpose="work"),
    profile(6, "chance", day(6), purpose="work", channel="web"),
    profile(7, "risk", day(6), purpose="work"),
]
ARRIVALS = [
    make_arrival(1, day(1, 31), purpose="work", channel="desk"),
    make_arrival(2, day(2), purpose="work", channel="desk"),
    make_arrival(3, day(6), purpose="study", channel="desk"),
    make_arrival(4, day(6, 2), purpose="work", channel="web"),
]
CASE_COLUMNS = ("application_id", "audit_group", "purpose", "hit", "refused")
CASES = [
    (1, "a", "work", True, False),
    (2, "a", "work", False, False),
    (3, "a", "work", False, True),
    (4, "a", "study", False, False),
    (5, "b", "work", None, False),
    (6, "b", "study", True, False),
    (7, "b", "study", False, False),
    (8, "b", "study", False, False),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sets")
    on_time_report = make_report(1, 2, day(1), day(1, 5))
    late_report = make_report(2, 2, day(1), day(3))
    unknown_source_report = make_report(3, 3, day(1), day(1, 5)) | {"source": "hearsay"}
    write_tables(
        data_dir,
        published_profiles=PROFILE_SETS,
        arrivals=ARRIVALS + ARRIVALS[-1:],
        applications=[dict(zip(CASE_COLUMNS, case)) for case in CASES + CASES[:1]],
        hit_reports=[
            on_time_report,
            on_time_report,
            late_report,
            unknown_source_report,
        ],
        hit_sources=HIT_SOURCES,
    )
    return data_dir


def test_set_is_active_from_its_creation_timestamp(spark, tables):
    assert_same_rows(
        assignment.assign_as_of_submission(spark, tables).collect(),
        [
            (1, None, None, "inbetween"),
            (2, day(2), 2, "risk"),
            (3, day(6), None, "inbetween"),
            (4, day(6), 6, "chance"),
        ],
    )


def test_source_matching_ignores_late_duplicate_and_unknown_source_reports(
    spark, tables
):
    matched_df = assignment.match_arrivals_to_sources(spark, tables)
    assert_same_rows(
        matched_df.drop("sources", "profile_type").collect(),
        [
            (1, 0, None, True),
            (2, 1, day(1, 5), False),
            (3, 0, None, True),
            (4, 0, None, True),
        ],
    )


def test_type_change_ends_profile_lifetime(spark, tables):
    assert_same_rows(
        published.profile_lifetimes(spark, tables).collect(),
        [
            (1, "chance", day(2), day(6), 2),
            (2, "risk", day(2), day(4), 1),
            (4, "chance", day(4), day(6), 1),
            (5, "risk", day(6), None, 1),
            (6, "chance", day(6), None, 1),
        ],
    )


def test_duplicate_and_more_specific_rules_overlap(spark, tables):
    assert_same_rows(
        published.profile_overlaps(spark, tables).collect(),
        [(5, 6, day(6), 1, True), (5, 7, day(6), 3, False), (6, 7, day(6), 1, True)],
    )


def test_assignment_migration_covers_all_arrivals_per_release(spark, tables):
    assert_same_rows(
        published.assignment_migration(spark, tables).collect(),
        [
            (day(4), "chance", "chance", 1, 0.25),
            (day(4), "risk", "chance", 3, 0.75),
            (day(6), "chance", "chance", 1, 0.25),
            (day(6), "chance", "inbetween", 1, 0.25),
            (day(6), "chance", "risk", 2, 0.5),
        ],
    )


def test_coverage_uses_active_set_for_every_month(spark, tables):
    assert_same_rows(
        monitoring.profile_coverage(spark, tables).collect(),
        [
            (date(2025, 1, 1), None, "risk", 1, 1, 1.0),
            (date(2025, 2, 1), None, "risk", 1, 1, 1.0),
            (date(2025, 6, 1), None, "chance", 1, 1, 0.5),
            (date(2025, 6, 1), None, "inbetween", 1, 0, 0.5),
        ],
    )


def test_null_outcomes_are_not_false_positives_or_false_negatives(spark, tables):
    assert_same_rows(
        audits.audit_group_disparity(spark, tables).collect(),
        [("a", 4, 0.0, 0.75, 3.0, 0.5, 0.0), ("b", 4, 0.0, 0.25, 1 / 3, 0.0, 1.0)],
    )


def test_feature_associations_detect_proxy_for_audit_group(spark, tables):
    # The purpose-by-group contingency table is [[3, 1], [1, 3]]; each expected count is 2.
    associations_df = audits.feature_associations(spark, tables).filter(
        "chi_square > 1e-9"
    )
    assert_same_rows(
        associations_df.select("chi_square", "cramers_v").collect(), [(2.0, 0.5)]
    )


def test_replacing_one_feature_with_its_mode_flips_profile_type(spark, tables):
    assert_same_rows(
        audits.single_feature_flips(spark, tables).collect(),
        [
            ("purpose", "inbetween", "risk", "work", 1),
            ("channel", "chance", "risk", "desk", 1),
        ],
    )
