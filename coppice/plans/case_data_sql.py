"""DuckDB reference queries for the jobs in ``coppice.plans.case_data``."""

from coppice import sql_parts as sql
from coppice.defaults import SOURCES
from coppice.sources.schemas import FEATURE_COLUMNS

_SOURCE_FLAGS = ", ".join(
    f"""outcome = 'approved' AND EXISTS (
        FROM hit_reports r WHERE r.applicant_id = i.applicant_id
            AND r.source = '{name}' AND r.occurred_at > latest.decided_at) AS {name}"""
    for name in SOURCES
)

PREPARED_CASES = f"""
WITH {sql.deduplicated_cte("arrivals")}, {sql.LATEST_DECISIONS}, flagged AS (
    SELECT i.*, outcome = 'refused' AS refused, {_SOURCE_FLAGS}
    FROM incoming i JOIN latest USING (application_id)
    WHERE outcome IN ('approved', 'refused')
        AND application_id NOT IN (SELECT application_id FROM applications)
)
FROM (
    SELECT DISTINCT application_id, 'history' AS origin, submitted_at, {sql.FEATURE_LIST},
        hit, refused, {sql.SOURCE_LIST}
    FROM applications
    UNION ALL
    SELECT application_id, 'new', submitted_at, {sql.FEATURE_LIST},
        {" OR ".join(SOURCES)}, refused, {sql.SOURCE_LIST}
    FROM flagged
)
WHERE submitted_at >= '2021-01-01' AND submitted_at < '2026-01-01'
"""

APPLICATION_ERRORS = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY application_id) AS copies,
        coalesce(list_bool_or([{sql.SOURCE_LIST}]), false) AS has_source
    FROM applications
)
FROM (
    SELECT DISTINCT application_id, unnest([
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN list_count({sql.PATH}) < 7 THEN 'null_feature' END,
        CASE WHEN hit IS NULL OR refused IS NULL THEN 'null_outcome' END,
        CASE WHEN (hit AND NOT has_source) OR (NOT hit AND has_source) THEN 'source_mismatch' END,
        CASE WHEN hit AND refused THEN 'hit_on_refusal' END,
        CASE WHEN submitted_at IS NULL OR submitted_at > decided_at THEN 'bad_time' END
    ]) AS fault, copies
    FROM counted
)
WHERE fault IS NOT NULL
"""


def _json_field(name: str, data_type: str) -> str:
    """Return SQL that extracts a field from the JSON ``document``, or null on a type mismatch."""
    non_integer_types = {"string": "'VARCHAR'", "boolean": "'BOOLEAN'"}
    json_types = non_integer_types.get(data_type, "'BIGINT', 'UBIGINT'")
    return f"""CASE WHEN json_type(document, '$.{name}') IN ({json_types})
        THEN try_cast(document ->> '$.{name}' AS {data_type}) END AS {name}"""


_HAS_TYPE_MISMATCH = " OR ".join(
    f"(json_type(document, '$.{name}') != 'NULL' AND {name} IS NULL)"
    for name in FEATURE_COLUMNS
)

# Defines the ``messages`` CTE: each intake message with its typed fields and ``problem`` code.
PARSED_MESSAGES = f"""documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM intake_messages
), fields AS (
    SELECT *, {_json_field("application_id", "bigint")},
        {", ".join(_json_field(*column) for column in FEATURE_COLUMNS.items())}
    FROM documents
), messages AS (
    SELECT *, CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN application_id IS NULL THEN 'bad_id'
        WHEN {_HAS_TYPE_MISMATCH} THEN 'bad_feature' END AS problem
    FROM fields
)"""

MESSAGE_STATUSES = f"""
WITH {PARSED_MESSAGES}
SELECT message_id,
    coalesce(problem, if(row_number() OVER newest_first = 1, 'accepted', 'superseded')) AS status,
    application_id,
    {", ".join(f"CASE WHEN problem IS NULL THEN {name} END AS {name}" for name in FEATURE_COLUMNS)}
FROM messages
WINDOW newest_first AS (
    PARTITION BY application_id, problem ORDER BY received_at DESC, message_id DESC)
"""
