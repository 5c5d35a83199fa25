"""DuckDB reference queries for the jobs in ``coppice.plans.assignment``."""

from coppice import sql_parts as sql

ASSIGNMENTS = f"""
WITH {sql.assigned_ctes("arrivals")}
SELECT application_id, profile_id, profile_type, depth FROM assigned
"""

ASSIGNMENTS_AT_SUBMISSION = f"""
WITH {sql.ASSIGNED_AS_OF}
SELECT application_id, created_at AS set_created_at, profile_id, profile_type FROM assigned
"""

CURRENT_ASSIGNMENTS = f"""
WITH {sql.assigned_ctes("arrivals")}, {sql.RELEASES}, earlier AS (
    FROM winners WHERE created_at = (SELECT previous_at FROM releases WHERE next_at IS NULL)
), marked AS (
    SELECT *, application_id NOT IN (SELECT application_id FROM decisions) AS is_open FROM assigned
)
SELECT application_id, is_open, coalesce(e.profile_type, 'inbetween') AS old_type,
    if(is_open, a.profile_id, e.profile_id) AS profile_id,
    if(is_open, a.profile_type, old_type) AS profile_type
FROM marked a LEFT JOIN earlier e USING (full_path)
"""

EXPLANATIONS = f"""
WITH {sql.STANDARD_BUILD}, {sql.deduplicated_cte("arrivals")}, deepest AS (
    SELECT application_id, n.path, n.profile_type
    FROM (FROM incoming, range(1, 8) AS layers(d)) i JOIN nodes n ON n.path = i.full_path[1:d]
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY d DESC) = 1
)
SELECT application_id, coalesce(n.path, []) AS node_path,
    coalesce(n.profile_type, 'inbetween') AS node_type, a.path AS profile_path, CASE
        WHEN a.path IS NOT NULL THEN 'profile'
        WHEN len(node_path) < 3 THEN 'too_shallow'
        WHEN node_type = 'inbetween' THEN 'neutral'
        ELSE 'split' END AS reason
FROM {sql.with_profile("(SELECT *, 0 AS variant FROM incoming)")} a
LEFT JOIN deepest n USING (application_id)
"""

SOURCE_MATCHES = f"""
WITH {sql.assigned_ctes("arrivals")}, {sql.KNOWN_SOURCE_REPORTS}, {sql.SOURCE_MATCHES}
SELECT application_id, reports, sources, last_reported_at, profile_type, profile_decides FROM known
"""

HANDLING_TRACKS = f"""
WITH {sql.assigned_ctes("arrivals")}, {sql.KNOWN_SOURCE_REPORTS}, {sql.SOURCE_MATCHES}, {sql.TRACKS}
SELECT application_id, reports, sources, profile_type, profile_decides, profile_points,
    source_points, score, track
FROM tracked
"""

WEIGHTED_SAMPLE = f"""
WITH {sql.assigned_ctes("arrivals")}, drawn AS (
    SELECT *, count(*) OVER (PARTITION BY profile_id) AS stratum_size,
        row_number() OVER (PARTITION BY profile_id ORDER BY sha256(application_id::VARCHAR))
            AS place
    FROM assigned QUALIFY place <= if(profile_id IS NULL, 100, 5)
)
SELECT application_id, profile_id, profile_type, place::INT AS draw_rank,
    stratum_size / count(*) OVER (PARTITION BY profile_id) AS weight
FROM drawn
"""
