"""DuckDB reference queries for the final output of ``coppice.streaming.outcomes``."""

from coppice import sql_parts as sql

STREAMED_NODES = f"""
WITH {sql.standard_cases_cte()}, {sql.NODES}
SELECT path, size, hit_rate, refusal_rate, profile_type FROM nodes
"""

APPROVAL_HIT_PAIRS = f"""
WITH {sql.deduplicated_cte("arrivals")}, {sql.KNOWN_SOURCE_REPORTS}
SELECT decision_id, hit_id, application_id, source, decided_at, occurred_at
FROM decisions JOIN incoming USING (application_id) JOIN reports USING (applicant_id)
WHERE outcome = 'approved' AND occurred_at > decided_at
    AND occurred_at <= decided_at + INTERVAL 1826 DAY
"""
