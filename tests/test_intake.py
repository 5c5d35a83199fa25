"""Tests for strict parsing of intake messages."""

from datetime import datetime

from coppice.plans.case_data import ingest_intake_messages
from coppice.sources.tables import read_raw_table
from tests.support import add_file

# Synthetic payloads and their expected statuses. Most are intentionally invalid.
PAYLOADS = {
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    '[{"application_id": 1}]': "malformed",
    '{"application_id": 1': "malformed",
    '{"application_id": 1, "office": "cut': "malformed",
    '{"application_id": 1} trailing': "malformed",
    '{"application_id": 1}]': "malformed",
    '{"application_id": 1}, 5': "malformed",
    '{"application_id": 1}{"application_id": 2}': "malformed",
    '{"application_id": 1,}': "malformed",
    "{'application_id': 1}": "malformed",
    '{"application_id": 01}': "malformed",
    '{"application_id": 1, "extra": NaN}': "malformed",
    "{}": "bad_id",
    '{"application_id": null}': "bad_id",
    '{"application_id": "1", "office": 3}': "bad_id",
    '{"application_id": 1.0}': "bad_id",
    '{"application_id": 1e3}': "bad_id",
    '{"application_id": true}': "bad_id",
    '{"application_id": 9223372036854775808}': "bad_id",
    '{"Application_Id": 1}': "bad_id",
    '{"inner": {"application_id": 1}}': "bad_id",
    '{"application_id": 1, "sponsored": "true"}': "bad_feature",
    '{"application_id": 1, "stay_band": 2147483648}': "bad_feature",
    '{"application_id": 1, "stay_band": 4.0}': "bad_feature",
    '{"application_id": 1, "office": ["x"]}': "bad_feature",
    '{"application_id": 1, "sector": {}}': "bad_feature",
    '{"application_id": -9223372036854775808, "Office": 3, "agency_id": "?"}': "accepted",
    '{"application_id": 1, "office": "first", "submitted_at": "soon"}': "superseded",
    '\n{"\\u006fffice" :\t" \\ud83d\\ude00\\"", "application_id":1, "stay_band": -2147483648, '
    '"purpose": null, "submitted_at": "2026-03-29T02:30:00"} ': "accepted",
}


def test_messages_are_routed_by_status(spark, tmp_path):
    payloads = list(PAYLOADS)
    messages = (
        {
            "message_id": message_id,
            "received_at": datetime(2026, 1, 1),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    )
    add_file(tmp_path, "intake_messages", messages)

    result = ingest_intake_messages(spark, tmp_path, tmp_path).collect()

    assert {payloads[row.message_id]: row.status for row in result} == PAYLOADS
    for row in result:
        assert (row.application_id is None) == (row.status in ("malformed", "bad_id"))
    quarantine = read_raw_table(spark, tmp_path, "intake_quarantine").select(
        "payload", "status"
    )
    assert dict(quarantine.collect()) == dict(list(PAYLOADS.items())[:-3])
    accepted = read_raw_table(spark, tmp_path, "intake_applications")
    fields = accepted.select("application_id", "office", "stay_band", "submitted_at")
    assert sorted(fields.collect()) == [
        (-(2**63), None, None, None),
        (1, ' \U0001f600"', -(2**31), datetime(2026, 3, 29, 2, 30)),
    ]
