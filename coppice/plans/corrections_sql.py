"""DuckDB SQL equivalents of the jobs in ``coppice.plans.corrections``."""

from coppice import sql_parts as sql

_CHANGES = (
    "changes AS (FROM application_changes WHERE change_type IN ('upsert', 'delete'))"
)

# ``merged``: one case table snapshot per ``cutoff`` in ``cutoffs``, with earlier changes applied.
_MERGED = """merged AS (
    FROM cutoffs JOIN (FROM applications UNION ALL BY NAME FROM changes)
        ON changed_at IS NULL OR changed_at < cutoff
    QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
        PARTITION BY cutoff, application_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
)"""


def _merged_ctes(**cutoffs: str) -> str:
    rows = ", ".join(
        f"('{state}', TIMESTAMP '{cutoff}')" for state, cutoff in cutoffs.items()
    )
    return f"{_CHANGES}, cutoffs(state, cutoff) AS (VALUES {rows}), {_MERGED}"


MERGED_APPLICATIONS = f"""
WITH {_merged_ctes(now="infinity")}
SELECT application_id, submitted_at, {sql.FEATURE_LIST}, hit, refused, change_id FROM merged
"""

VERSION_HISTORY = f"""
WITH {_CHANGES}, cutoffs AS (
    SELECT month_start, coalesce(month_start + INTERVAL 1 MONTH, '-infinity') AS cutoff,
        row_number() OVER (ORDER BY month_start NULLS FIRST) - 1
            + (SELECT coalesce(max(version), 0) FROM dataset_versions) AS version
    FROM (SELECT date_trunc('month', changed_at)::DATE AS month_start FROM changes
          UNION SELECT NULL)
), {_MERGED}, compared AS (
    SELECT coalesce(a.version, b.version + 1) AS version, a.hit, a.changed_at,
        a.application_id IS NOT NULL AS is_in, b.application_id IS NOT NULL AS was_in
    FROM merged a FULL JOIN merged b ON a.version = b.version + 1
        AND a.application_id = b.application_id
)
SELECT version, month_start, count(*) FILTER (is_in) AS cases, count(*) FILTER (hit) AS hits,
    count(month_start) FILTER (is_in AND NOT was_in) AS inserted,
    count(*) FILTER (was_in AND NOT is_in) AS deleted,
    count(*) FILTER (was_in AND is_in AND changed_at >= month_start) AS replaced
FROM cutoffs LEFT JOIN compared USING (version) GROUP BY ALL
"""

EARLIER_PROFILES = f"""
WITH {_merged_ctes(earlier="2025-10-01", now="infinity")},
    {sql.standard_cases_cte("merged", variant="state")}, {sql.BUILD}
SELECT p.path, p.profile_type, p.size, p.hit_rate, p.refusal_rate, n.profile_type AS type_now
FROM profiles p LEFT JOIN (FROM profiles WHERE variant = 'now') n USING (path)
WHERE p.variant = 'earlier'
"""

REFRESHED_NODES = f"""
WITH {_merged_ctes(earlier="-infinity", now="infinity")}, counted AS (
    SELECT {sql.PATH}[1:depth] AS path,
        count(*) FILTER (state = 'earlier') AS size_before, count(*) FILTER (state = 'now') AS size,
        avg(hit::INT) FILTER (state = 'now') AS hit_rate,
        avg(refused::INT) FILTER (state = 'now') AS refusal_rate
    FROM merged, range(1, 8) AS layers(depth) GROUP BY ALL
)
SELECT *, CASE WHEN size >= 25 THEN {sql.STANDARD_TYPE} END AS profile_type
FROM counted WHERE size >= 25 OR size_before >= 25
"""
