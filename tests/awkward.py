"""Small synthetic input tables that cover the edge cases their schemas allow.

They include nulls in every nullable column, duplicate rows, a hot key on a third of the rows, tied
and boundary timestamps, null-like strings, malformed trees and rules that can never match.
"""

import json
import random
from datetime import datetime, timedelta

from coppice.defaults import FEATURES, SOURCES

FEATURE_VALUES = {
    "purpose": ["study"] * 6 + ["work"] * 3 + [None, None, "", " Study"],
    "channel": ["desk"] * 4 + ['say "a|b"\\', "null", None],
    "office": ["caf\u00e9"] * 4
    + ["cafe\u0301", "\uffee", "\U0001f600\t\n\x7f\x01", None],
    "sponsored": [True, False, False, None],
    "stay_band": [2, 2, 12, 12, -1, None],
    "entry_type": ["single"] * 5 + ["Single", None],
    "sector": ["farm"] * 8 + ["x" * 3000, None],
}

_ONE_MICROSECOND = timedelta(microseconds=1)
_TIME_BOUNDARIES = [
    datetime(year, 1, 1) for year in (2018, 2019, 2021, 2023, 2024, 2026)
]
# The last value falls in the daylight saving time gap in Central Europe.
_EDGE_CASE_TIMES = [
    *_TIME_BOUNDARIES,
    *(boundary - _ONE_MICROSECOND for boundary in _TIME_BOUNDARIES),
    datetime(2018, 1, 1) + timedelta(days=1826) + _ONE_MICROSECOND,
    datetime(2024, 3, 31, 2, 30),
]
_RELEASE_TIMES = [
    datetime(2024, 3, 31, 2, 30),
    *(datetime(2025, month, 1) for month in (1, 4, 7, 10)),
]
_PROFILE_TYPES = ["chance", "risk", "inbetween"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    applications = [_make_application(rng, row_id) for row_id in range(-200, 2800)]
    arrivals = [_make_arrival(rng, row_id) for row_id in range(2790, 3300)]
    return {
        "applications": _with_duplicates(rng, applications),
        "application_changes": _with_duplicates(
            rng, [_make_change(rng, row_id) for row_id in range(900)]
        ),
        "arrivals": _with_duplicates(rng, arrivals),
        "decisions": [_make_decision(rng, row_id) for row_id in range(900)],
        "hit_reports": _with_duplicates(
            rng, [_make_report(rng, row_id) for row_id in range(300)]
        ),
        "intake_messages": [_make_message(rng, row_id) for row_id in range(300)],
        "saved_trees": saved_trees(rng),
        "published_profiles": _make_published_profiles(rng),
        "parameter_sets": _make_parameter_sets(),
        "dataset_versions": [
            {
                "version": version,
                "committed_at": _TIME_BOUNDARIES[0],
                "operation": "write",
            }
            for version in (3, 11, 9)
        ],
        "hit_sources": [
            {"source": name, "label": f"List {name}"}
            for name in (*SOURCES[1:], "extra")
        ],
        "score_weights": [
            {"factor": name, "weight": weight}
            for name, weight in {
                "chance": -20,
                "risk": 20,
                "src_1": 9,
                "src_2": 15,
            }.items()
        ],
        "track_limits": [
            {"track": name, "min_score": min_score}
            for name, min_score in {
                "regular": -5,
                "fast": None,
                "intensive": 20,
            }.items()
        ],
    }


def saved_trees(rng: random.Random, chain: int = 40) -> list[dict]:
    """Generate random trees, a star, a path of ``chain`` nodes, and all kinds of invalid links."""
    ids = iter(rng.sample(range(-5000, 5000), 10_000))
    nodes: list[dict] = []

    def add_node(tree_id: int, parent: dict | None) -> dict:
        inherits_type = parent is not None and rng.random() < 0.7
        nodes.append(
            {
                "node_id": next(ids),
                "tree_id": tree_id,
                "parent_id": parent and parent["node_id"],
                "feature": rng.choice([*FEATURES, None]),
                "feature_value": rng.choice(["a", "b", "", None]),
                "profile_type": (
                    parent["profile_type"]
                    if inherits_type
                    else rng.choice([*_PROFILE_TYPES * 3, "Risk"])
                ),
                "total_count": rng.randrange(100),
                "hit_percentage": _maybe_null(rng, rng.uniform(0, 100)),
                "refusal_percentage": _maybe_null(rng, rng.uniform(0, 100)),
                "hit_counts": _maybe_null(rng, [1, None, 3]),
            }
        )
        return nodes[-1]

    def add_chain(tree_id: int, length: int, parent: dict | None = None) -> list[dict]:
        return [parent := add_node(tree_id, parent) for _ in range(length)]

    for tree_id in range(30):
        tree_nodes = add_chain(tree_id, 1)
        for _ in range(rng.choice([0, 2, 10, 40])):
            tree_nodes.append(add_node(tree_id, rng.choice(tree_nodes[-6:])))
    hub = add_chain(30, 4)[-1]
    for _ in range(200):
        add_node(30, hub)
    for node in add_chain(31, chain)[::7]:
        add_node(31, node)
    add_chain(31, 3)
    for tree_id, length in ((32, 1), (33, 3), (34, 10)):
        cycle = add_chain(tree_id, length)
        cycle[0]["parent_id"] = cycle[-1]["node_id"]
        add_chain(tree_id, 12, cycle[0])
    add_chain(35, 5)[0]["parent_id"] = 99_999
    add_chain(36, 2, parent=hub)
    rng.shuffle(nodes)
    return nodes


def text(value: object) -> str | None:
    """Convert a feature value to its string form in a path, preserving nulls."""
    return None if value is None else str(value)


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.06 else value


def _key(rng: random.Random, low: int, high: int) -> int:
    return low if rng.random() < 1 / 3 else rng.randrange(low, high)


def _random_time(rng: random.Random, first_year: int, years: int) -> datetime:
    start = datetime(first_year, 1, 1)
    return rng.choice(
        [
            rng.choice(_EDGE_CASE_TIMES),
            start + timedelta(days=30 * rng.randrange(12 * years)),
            *[start + timedelta(days=rng.uniform(0, 365 * years))] * 2,
        ]
    )


def _random_features(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in FEATURE_VALUES.items()}


def _make_submission(rng: random.Random, application_id: int) -> dict:
    return {
        "application_id": application_id,
        "applicant_id": _maybe_null(rng, _key(rng, -7, 150)),
        "agency_id": _maybe_null(rng, _key(rng, -1, 6)),
        "audit_group": rng.choice(["a", "a", "A", None]),
        "declared_funds": _maybe_null(
            rng, rng.choice([-1, 500, 2**62, rng.randrange(1000)])
        ),
        "remarks": rng.choice([None, "", "two\nlines"]),
        **_random_features(rng),
    }


def _make_application(rng: random.Random, application_id: int) -> dict:
    row = _make_submission(rng, application_id)
    hit_probability = random.Random(repr([row[name] for name in FEATURES[:4]])).choice(
        [0, 0, 0.07, 0.3]
    )
    hit = rng.random() < hit_probability
    return row | {
        "submitted_at": _maybe_null(rng, _random_time(rng, 2017, 7)),
        "decided_at": _maybe_null(rng, _random_time(rng, 2020, 5)),
        "hit": None if row["office"] == "\uffee" else _maybe_null(rng, hit),
        "refused": (
            None if row["channel"] == "null" else _maybe_null(rng, rng.random() < 0.04)
        ),
        **{name: _maybe_null(rng, hit and rng.random() < 0.2) for name in SOURCES[:-1]},
        SOURCES[-1]: None,
    }


def _make_arrival(rng: random.Random, application_id: int) -> dict:
    submitted_at = _random_time(rng, 2024, 2)
    delay = rng.choice(
        [timedelta(0), timedelta(days=7), timedelta(days=7) + _ONE_MICROSECOND]
    )
    timestamps = {"submitted_at": submitted_at, "received_at": submitted_at + delay}
    row = _make_submission(rng, application_id) | timestamps
    return row | rng.choice([{}] * 18 + [{"office": "new"}, {"purpose": "new"}])


def _make_change(rng: random.Random, change_id: int) -> dict:
    change_type = rng.choice(["upsert"] * 4 + ["delete"] * 3 + ["UPSERT"])
    application_id = _key(rng, 2000, 2900)
    row = {"application_id": application_id}
    if change_type != "delete":
        row = _make_application(rng, application_id)
    month = 11 if change_type == "UPSERT" else rng.choice([7, 10, 12])
    changed_at = datetime(2025, month, 1) - rng.choice([0, 1]) * _ONE_MICROSECOND * (
        change_type != "UPSERT"
    )
    return row | {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_type": change_type,
    }


def _make_decision(rng: random.Random, decision_id: int) -> dict:
    return {
        "decision_id": decision_id,
        "application_id": _key(rng, 2795, 3320),
        "decided_at": _random_time(rng, 2024, 2),
        "recorded_at": _TIME_BOUNDARIES[-1],
        "outcome": rng.choice(
            ["approved"] * 5 + ["refused", "withdrawn", "Approved", None]
        ),
    }


def _make_report(rng: random.Random, hit_id: int) -> dict:
    return {
        "hit_id": hit_id,
        "applicant_id": _maybe_null(rng, _key(rng, -7, 170)),
        "source": rng.choice([*SOURCES, "extra", "SRC_2", "", None]),
        "occurred_at": _maybe_null(rng, _random_time(rng, 2024, 2)),
        "reported_at": _random_time(rng, 2024, 2),
    }


def _make_message(rng: random.Random, message_id: int) -> dict:
    fields = {"application_id": _key(rng, -3, 100), **_random_features(rng)}
    del fields[rng.choice(FEATURES)]
    type_mismatches = [
        {"stay_band": "2"},
        {"sponsored": 1},
        {"office": 7},
        {"application_id": "7"},
    ]
    payload = json.dumps(
        fields | rng.choice([{}] * 16 + type_mismatches),
        ensure_ascii=rng.random() < 0.5,
    )
    return {
        "message_id": message_id,
        "received_at": rng.choice(_TIME_BOUNDARIES),
        "payload": rng.choice(
            [payload] * 16 + [payload[:-1], f"[{payload}]", "", None]
        ),
    }


def _make_published_profiles(rng: random.Random) -> list[dict]:
    def make_rule(feature_names: list[str]) -> list[dict]:
        return [
            {"name": name, "value": text(rng.choice(FEATURE_VALUES[name]))}
            for name in feature_names
        ]

    study_condition = {"name": "purpose", "value": "study"}
    rules = [make_rule(FEATURES[: rng.randrange(2, 6)]) for _ in range(40)] + [
        make_rule(["sector", "stay_band"]),
        [],
        [None],
        [study_condition] * 3,
        [study_condition, {"name": "purpose", "value": "work"}],
        [study_condition, {"name": "Channel", "value": "desk"}],
        [study_condition, {"name": None, "value": None}],
        [{"name": "sponsored", "value": "true"}],
    ]
    ids = iter(rng.sample(range(-500, 500), 1000))
    return [
        {
            "profile_id": next(ids),
            "features": rng.sample(conditions, len(conditions)),
            "hit_percentage": _maybe_null(rng, rng.random()),
            "size": _maybe_null(rng, rng.randrange(-2, 30)),
            "profile_type": rng.choice(["chance", "risk"] * 6 + ["inbetween", "Risk"]),
            "created_at": created_at,
            "parameter_set": rng.choice(["{}", "{ }"][: 1 + release_index % 2]),
            "dataset": "older",
            "dataset_version": rng.randrange(5),
        }
        for release_index, created_at in enumerate(_RELEASE_TIMES)
        for conditions in rng.choices(rules, k=60)
    ]


def _make_parameter_sets() -> list[dict]:
    base_params = {
        "features_ordered": list(FEATURES),
        "chance_max_hit": 2,
        "chance_max_refusal": 8,
        "risk_min_hit": 12,
        "min_group_size": 10,
        "min_depth": 3,
    }
    overrides = [
        {},
        {"min_depth": 0},
        {"min_depth": 9},
        {"features_ordered": FEATURES[::-1], "chance_max_hit": 20, "min_group_size": 1},
        {"features_ordered": ["office"], "min_depth": 1, "risk_min_hit": 0},
        {"features_ordered": []},
        {"features_ordered": None},
        {"features_ordered": ["office", None]},
        {"features_ordered": ["office", "office"]},
        {"features_ordered": ["hit"]},
        {"risk_min_hit": float("nan")},
        {"chance_max_hit": -0.5},
        {"min_group_size": 0},
        {"min_depth": None},
    ]
    return [
        base_params | override | {"set_id": set_id}
        for set_id, override in enumerate(overrides)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with some duplicated once and one duplicated many times."""
    all_rows = [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *[rows[len(rows) // 2]] * 100,
    ]
    return rng.sample(all_rows, len(all_rows))
