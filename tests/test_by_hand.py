"""Compare reports on small tables against hand-computed or brute-force results."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import numpy as np

from coppice.defaults import FEATURES, SOURCES, DEFAULT_PROFILE_SETTINGS
from coppice.operators.logistic import fit_logistic
from coppice.plans import (
    feeds,
    follow_up,
    follow_up_sql,
    monitoring,
    published,
    releasing,
    saved_trees,
    tuning,
)
from tests import brute_force
from tests.support import assert_same_rows, frame, profile, run_sql, write_tables


def day(month: int, day_of_month: int = 1) -> datetime:
    return datetime(2025, month, day_of_month)


def make_arrival(application_id: int, submitted_at: datetime, **overrides) -> dict:
    timestamps = {"submitted_at": submitted_at, "received_at": submitted_at}
    return {
        "application_id": application_id,
        "applicant_id": application_id,
        **timestamps,
        **overrides,
    }


def make_decision(
    decision_id: int,
    application_id: int,
    decided_at: datetime,
    outcome: str | None = "approved",
) -> dict:
    timestamps = {"decided_at": decided_at, "recorded_at": decided_at}
    return {
        "decision_id": decision_id,
        "application_id": application_id,
        "outcome": outcome,
        **timestamps,
    }


def make_report(
    hit_id: int, applicant_id: int | None, occurred_at: datetime, reported_at: datetime
) -> dict:
    timestamps = {"occurred_at": occurred_at, "reported_at": reported_at}
    return {
        "hit_id": hit_id,
        "applicant_id": applicant_id,
        "source": "src_1",
        **timestamps,
    }


HIT_SOURCES = [{"source": "src_1", "label": "One"}]


def test_repeated_incident_report_counts_as_monthly_source_activity(spark, tmp_path):
    original = make_report(1, 7, day(1, 1), day(1, 11))
    repeated = make_report(2, 7, day(1, 1), day(2, 5))
    reports = [
        original,
        original,
        repeated,
        repeated,
        repeated,
        make_report(3, None, day(1, 1), day(1, 21)),
    ]
    write_tables(tmp_path, hit_reports=reports, hit_sources=HIT_SOURCES)
    assert_same_rows(
        feeds.hit_source_health(spark, tmp_path).collect(),
        [
            ("src_1", date(2025, 1, 1), 3, 2, 2, 1, 15.0, True),
            ("src_1", date(2025, 2, 1), 3, 1, 0, 0, None, True),
        ],
    )


def test_track_outcomes_use_point_in_time_profile_set(spark, tmp_path):
    write_tables(
        tmp_path,
        published_profiles=[
            profile(1, "chance", day(1), purpose="study"),
            profile(2, "risk", day(2), purpose="study"),
        ],
        arrivals=[
            make_arrival(1, day(1, 10), purpose="study"),
            make_arrival(2, day(2), purpose="study"),
        ],
        decisions=[
            make_decision(1, 1, day(1, 12)),
            make_decision(2, 2, day(2, 5), "refused"),
        ],
        hit_reports=[make_report(1, 1, day(3), day(4))],
        hit_sources=HIT_SOURCES,
        score_weights=[
            {"factor": "chance", "weight": -1},
            {"factor": "risk", "weight": 5},
        ],
        track_limits=[{"track": "fast"}, {"track": "intensive", "min_score": 5}],
    )
    assert_same_rows(
        follow_up.realised_outcomes_by_track(spark, tmp_path).collect(),
        [
            (date(2025, 1, 1), "fast", True, 1, 1, 0, 1, 0.0, 1.0, 2.0),
            (date(2025, 1, 1), "intensive", True, 1, 1, 1, 0, 1.0, 0.0, 4.0),
        ],
    )


def test_audit_flags_invalid_decisions(spark, tmp_path):
    decisions = [
        make_decision(1, 1, day(2)),
        make_decision(2, 9, day(2), "Approved"),
        make_decision(3, 1, day(1), None),
        make_decision(4, 1, day(3), "withdrawn") | {"recorded_at": day(2)},
    ]
    write_tables(tmp_path, arrivals=[make_arrival(1, day(2))] * 2, decisions=decisions)
    assert sorted(feeds.audit_decisions(spark, tmp_path).collect()) == [
        (2, "unknown_application", 9),
        (2, "unknown_outcome", 9),
        (3, "before_submission", 1),
        (3, "unknown_outcome", 1),
        (4, "recorded_early", 1),
    ]


def test_active_profile_usage_and_candidate_set_impact(spark, tmp_path):
    profiles = [
        profile(1, "risk", day(1), purpose="work"),
        profile(2, "chance", day(2), purpose="study"),
        profile(3, "chance", day(2), purpose="study"),
        profile(4, "risk", day(2), purpose="study", channel="desk"),
        profile(5, "risk", day(2), purpose="visit"),
    ]
    feature_values = [
        ("study", "desk"),
        ("study", "web"),
        ("study", None),
        ("work", "desk"),
    ]
    arrivals = [
        make_arrival(i, day(3), purpose=p, channel=c)
        for i, (p, c) in enumerate(feature_values)
    ]
    cases = [{"purpose": "work", "hit": True, "refused": False}] * 25
    write_tables(
        tmp_path, published_profiles=profiles, arrivals=arrivals * 2, applications=cases
    )
    assert sorted(published.profile_usage(spark, tmp_path).collect()) == [
        (2, "chance", 3, 2),
        (3, "chance", 3, 0),
        (4, "risk", 1, 1),
        (5, "risk", 0, 0),
    ]
    impact_df = published.candidate_set_impact(
        spark, tmp_path, replace(DEFAULT_PROFILE_SETTINGS, min_depth=1)
    )
    assert sorted(impact_df.collect()) == [
        ("chance", "inbetween", 2),
        ("inbetween", "risk", 1),
        ("risk", "inbetween", 1),
    ]


def test_open_workload(spark, tmp_path):
    arrivals = [
        make_arrival(1, day(12, 27)),
        make_arrival(2, day(12, 29)),
        make_arrival(3, day(12, 28)),
    ]
    decisions = [
        make_decision(1, 1, day(12, 30)),
        make_decision(2, 1, day(12, 31)),
        make_decision(3, 3, day(1)),
    ]
    write_tables(tmp_path, arrivals=arrivals, decisions=decisions)
    assert sorted(monitoring.open_workload_by_day(spark, tmp_path).collect()) == [
        (date(2025, 12, day_of_month), None, "inbetween", open_cases, max_age)
        for day_of_month, open_cases, max_age in [
            (27, 1, 0),
            (28, 1, 1),
            (29, 2, 2),
            (30, 1, 1),
            (31, 1, 2),
        ]
    ]


def test_hit_maturity(spark, tmp_path):
    approval_times = [day(10, 20), day(10, 20), day(10, 20), day(12, 20)]
    write_tables(
        tmp_path,
        arrivals=[make_arrival(i, day(1)) for i in range(4)],
        decisions=[
            make_decision(i, i, decided_at)
            for i, decided_at in enumerate(approval_times)
        ],
        hit_reports=[
            make_report(applicant_id, applicant_id, occurred_at, day(12, 31))
            for applicant_id, occurred_at in enumerate(
                [day(10, 21), day(12, 25), day(10, 20)]
            )
        ],
        hit_sources=HIT_SOURCES,
    )
    assert_same_rows(
        follow_up.hit_maturity_curve(spark, tmp_path).collect(),
        [(None, 0, 4, 1, 0.25), (None, 1, 2, 0, 0.25), (None, 2, 2, 1, 0.625)],
    )


def test_absorbed_nodes(spark, tmp_path):
    node_specs = [
        (None, "inbetween"),
        (0, "inbetween"),
        (1, "chance"),
        (2, "risk"),
        (3, "risk"),
    ]
    node_specs += [(4, "inbetween"), (1, "inbetween"), (None, "inbetween")]
    nodes = [
        {
            "node_id": node_id,
            "tree_id": node_id // 7,
            "parent_id": parent_id,
            "profile_type": profile_type,
        }
        for node_id, (parent_id, profile_type) in enumerate(node_specs)
    ]
    write_tables(tmp_path, saved_trees=nodes)
    assert sorted(saved_trees.absorbed_nodes(spark, tmp_path).collect()) == [
        (4, 0, 3, 1, "risk", False),
        (5, 0, 3, 2, "risk", True),
        (6, 0, 1, 1, "inbetween", False),
        (7, 1, None, None, "inbetween", False),
    ]


def types_per_row(rows: list[dict], settings) -> tuple[list[str], Counter]:
    """Return each row's profile type and the profile count per type from a brute-force build."""
    profiles = brute_force.profiles(rows, settings).values()
    profile_types = [
        brute_force.classify_group(members, settings) for members in profiles
    ]
    type_by_row_id = {
        id(row): profile_type
        for profile_type, members in zip(profile_types, profiles)
        for row in members
    }
    return [type_by_row_id.get(id(row), "inbetween") for row in rows], Counter(
        profile_types
    )


def test_feature_ablation_matches_rebuild_without_feature(spark, awkward, awkward_dir):
    rows, expected = awkward["applications"], []
    baseline_types, _ = types_per_row(rows, DEFAULT_PROFILE_SETTINGS)
    for excluded in FEATURES:
        remaining = tuple(feature for feature in FEATURES if feature != excluded)
        types, profile_counts = types_per_row(
            rows, replace(DEFAULT_PROFILE_SETTINGS, features=remaining)
        )
        counts = (
            profile_counts["chance"],
            profile_counts["risk"],
            types.count("chance"),
            types.count("risk"),
        )
        hits = sum(
            profile_type == "risk" and row["hit"] is True
            for profile_type, row in zip(types, rows)
        )
        expected.append(
            (
                excluded,
                *counts,
                hits,
                sum(old != new for old, new in zip(baseline_types, types)),
            )
        )
    assert_same_rows(tuning.feature_ablation(spark, awkward_dir).collect(), expected)


def test_source_ablation_matches_rebuild_without_source_hits(
    spark, awkward, awkward_dir
):
    rows, expected = awkward["applications"], []
    baseline_types, _ = types_per_row(rows, DEFAULT_PROFILE_SETTINGS)
    for source in SOURCES:
        ablated_rows = [
            (
                row | {"hit": False}
                if row["hit"] and [name for name in SOURCES if row[name]] == [source]
                else row
            )
            for row in rows
        ]
        transitions = Counter(
            zip(
                baseline_types, types_per_row(ablated_rows, DEFAULT_PROFILE_SETTINGS)[0]
            )
        )
        expected += [
            (source, *transition, count) for transition, count in transitions.items()
        ]
    assert_same_rows(tuning.source_ablation(spark, awkward_dir).collect(), expected)


def test_audit_flags_invalid_published_profiles(spark, tmp_path):
    default_parameters = json.loads(DEFAULT_PROFILE_SETTINGS.parameter_set)
    stats = {"size": 25, "hit_percentage": 0.02, "refusal_percentage": 0.08}
    valid_profile = (
        profile(0, "chance", day(1), office="a", purpose=None, channel="c") | stats
    )

    def make_rule(*names):
        return {"features": [{"name": name, "value": "x"} for name in names]}

    def make_parameters(**overrides):
        return {"parameter_set": json.dumps(default_parameters | overrides)}

    cases = [
        ({}, []),
        (make_parameters(extra=[1], minimal_groupsize=2.5e1), []),
        ({"size": 24, "refusal_percentage": None}, ["too_small", "wrong_type"]),
        ({"hit_percentage": None, "profile_type": "risk"}, ["no_statistics"]),
        ({"hit_percentage": 0.12, "profile_type": "risk"}, []),
        ({"hit_percentage": float("nan"), "profile_type": "risk"}, ["wrong_type"]),
        (make_rule(), ["too_shallow"]),
        (make_rule("channel"), ["off_order", "too_shallow"]),
        (make_rule("purpose", "channel", "channel"), ["off_order"]),
        (make_rule("purpose", "channel", None), ["off_order"]),
        (make_parameters(features_ordered=["purpose", "channel"]), ["off_order"]),
        (
            make_parameters(minimal_groupsize="99") | make_rule("sector"),
            ["bad_parameters", "too_shallow"],
        ),
        (make_parameters(features_ordered=["purpose", None]), ["bad_parameters"]),
        (make_parameters(features_ordered=[1]), ["bad_parameters"]),
        (make_parameters(features_ordered="purpose"), ["bad_parameters"]),
        (
            {"parameter_set": DEFAULT_PROFILE_SETTINGS.parameter_set + " {}"},
            ["bad_parameters"],
        ),
    ]
    rows = [
        valid_profile | make_parameters() | case | {"profile_id": i}
        for i, (case, _) in enumerate(cases)
    ]
    write_tables(tmp_path, published_profiles=rows)
    actual = (
        releasing.audit_published_profiles(spark, tmp_path).drop("created_at").collect()
    )
    assert sorted(actual) == [
        (i, error) for i, (_, errors) in enumerate(cases) for error in errors
    ]


def test_release_effect_compares_reclassified_group_with_unchanged_group(
    spark, tmp_path
):
    refusals_by_group = {
        ("study", day(1, 31)): 1,
        ("study", day(2)): 3,
        ("work", day(1)): 2,
    }
    refusals_by_group |= {("work", day(9)): 1, ("work", datetime(2024, 1, 1)): 4}
    cases = [
        (*group, i < refusals)
        for group, refusals in refusals_by_group.items()
        for i in range(4)
    ]
    write_tables(
        tmp_path,
        published_profiles=[
            profile(1, "chance", day(1), purpose="visit"),
            profile(2, "risk", day(2), purpose="study"),
        ],
        arrivals=[
            make_arrival(i, submitted_at, purpose=purpose)
            for i, (purpose, submitted_at, _) in enumerate(cases)
        ],
        decisions=[
            make_decision(i, i, day(12), "refused" if refused else "approved")
            for i, (*_, refused) in enumerate(cases)
        ],
    )
    assert sorted(releasing.release_effect_on_refusals(spark, tmp_path).collect()) == [
        (day(2), "inbetween", "inbetween", 4, 4, 0.5, 0.25, 0.5, 1.0),
        (day(2), "inbetween", "risk", 4, 4, 0.25, 0.75, 3.0, 6.0),
    ]


def test_gradient_is_zero_at_fitted_score_weights(
    spark, awkward_dir, sample_dir, caplog
):
    for data_dir in (awkward_dir, sample_dir):
        with caplog.at_level("INFO", "coppice"):
            factors = follow_up.fit_score_weights(spark, data_dir).collect()
        assert "the fit converged" in caplog.messages[-1]
        cases = run_sql(data_dir, follow_up_sql.FACTORS_PER_CASE).to_pylist()
        factors_per_case = (
            {"all", case["profile_type"], *case["sources"]} for case in cases
        )
        design_matrix = np.array(
            [[row.factor in names for row in factors] for names in factors_per_case],
            int,
        )
        labels = np.array([case["is_adverse"] for case in cases], int)
        coefficients = np.log([row.odds_factor for row in factors])
        gradient = (
            1 / (1 + np.exp(-design_matrix @ coefficients)) - labels
        ) @ design_matrix + coefficients
        assert len(factors) == 11 and np.abs(gradient).max() < 1e-5
        assert [row[2:4] for row in factors] == list(
            zip(design_matrix.sum(axis=0), labels @ design_matrix)
        )


def test_fit_logistic_logs_non_convergence(spark, caplog):
    examples_df = frame(
        spark, [([1], 1000, 1)], "inputs array<int>, cases long, positive long"
    )
    fit_logistic(examples_df, 1, max_steps=2)
    assert "has not converged after 2 steps" in caplog.text
