"""DuckDB reference queries for the reports in ``coppice.plans.published``."""

from coppice import sql_parts as sql

_RULES = """rules AS (
    SELECT *,
        list_sort(list_distinct([to_json([e.name, e.value])::VARCHAR FOR e IN features])) AS rule
    FROM published_profiles
    QUALIFY row_number() OVER (PARTITION BY created_at, rule ORDER BY profile_id) = 1
)"""

SETS_BY_PARAMETERS = """
SELECT parameter_set, created_at,
    (row_number() OVER (PARTITION BY parameter_set ORDER BY created_at))::INT AS run_number,
    created_at = max(created_at) OVER (PARTITION BY parameter_set) AS is_latest,
    created_at = max(created_at) OVER () AS is_active, count(*) AS profiles,
    count(*) FILTER (profile_type = 'chance') AS chance_profiles,
    count(*) FILTER (profile_type = 'risk') AS risk_profiles,
    coalesce(sum(size), 0)::BIGINT AS cases,
    sum(hit_percentage * size) FILTER (size > 0)
        / sum(size) FILTER (size > 0 AND hit_percentage IS NOT NULL) AS hit_rate,
    max(dataset_version) AS dataset_version
FROM published_profiles GROUP BY parameter_set, created_at
"""

SET_DIFFERENCES = f"""
WITH {sql.RELEASES}, {_RULES},
newer AS (FROM rules JOIN releases USING (created_at) WHERE number > 1),
older AS (FROM rules JOIN releases USING (created_at) WHERE next_at IS NOT NULL)
SELECT coalesce(n.created_at, o.next_at) AS created_at,
    coalesce(n.profile_id, o.profile_id) AS profile_id, CASE
        WHEN o.profile_id IS NULL THEN 'added'
        WHEN n.profile_id IS NULL THEN 'removed'
        WHEN n.profile_type = o.profile_type THEN 'kept'
        ELSE 'retyped' END AS change_kind,
    o.profile_type AS old_type, n.profile_type AS new_type, o.size AS old_size, n.size AS new_size
FROM newer n FULL JOIN older o ON o.next_at = n.created_at AND o.rule = n.rule
"""

RULE_LIFETIMES = f"""
WITH {sql.RELEASES}, {_RULES}, marked AS (
    SELECT *, lag(number) OVER (PARTITION BY rule, profile_type ORDER BY number)
        IS DISTINCT FROM number - 1 AS starts
    FROM rules JOIN releases USING (created_at)
), periods AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY rule ORDER BY number) AS period FROM marked
)
SELECT first(profile_id ORDER BY number) AS first_profile_id, profile_type,
    min(created_at) AS valid_from, last(next_at ORDER BY number) AS valid_to,
    count(*)::INT AS set_count
FROM periods GROUP BY rule, profile_type, period
"""

OVERLAPPING_PROFILES = f"""
WITH {sql.deduplicated_cte("arrivals")}, {sql.matching_ctes()}
SELECT a.profile_id AS low_id, b.profile_id AS high_id, created_at, count(*) AS cases,
    a.profile_type != b.profile_type AS types_differ
FROM incoming JOIN matches a USING (full_path) JOIN matches b USING (full_path, created_at)
WHERE a.profile_id < b.profile_id GROUP BY ALL
"""

MIGRATIONS = f"""
WITH {sql.deduplicated_cte("arrivals")}, {sql.matching_ctes()}, {sql.RELEASES}
SELECT r.created_at, coalesce(o.profile_type, 'inbetween') AS old_type,
    coalesce(n.profile_type, 'inbetween') AS new_type, count(*) AS cases,
    count(*) / (SELECT count(*) FROM incoming) AS case_share
FROM incoming i JOIN releases r ON r.number > 1
LEFT JOIN winners o ON o.full_path = i.full_path AND o.created_at = r.previous_at
LEFT JOIN winners n ON n.full_path = i.full_path AND n.created_at = r.created_at
GROUP BY 1, 2, 3
"""

RECHECKED_PROFILES = f"""
WITH {sql.standard_cases_cte()}, {sql.matching_ctes("cases")}, measured AS (
    SELECT profile_id, p.profile_type AS published_type, count(application_id) AS size, {sql.RATES}
    FROM (FROM published_profiles WHERE {sql.IS_ACTIVE_SET}) p
    LEFT JOIN (FROM matches JOIN cases USING (full_path)) USING (profile_id) GROUP BY ALL
)
SELECT *, if(size < 25, 'too_small', {sql.STANDARD_TYPE}) AS type_now,
    type_now = published_type AS still_holds
FROM measured
"""

USAGE_PER_PROFILE = f"""
WITH {sql.assigned_ctes("arrivals")}, matched AS (FROM matches JOIN incoming USING (full_path))
SELECT profile_id, profile_type,
    (SELECT count(*) FROM matched m WHERE m.profile_id = p.profile_id) AS matched_cases,
    (SELECT count(*) FROM assigned a WHERE a.profile_id = p.profile_id) AS assigned_cases
FROM published_profiles p WHERE {sql.IS_ACTIVE_SET}
"""

CANDIDATE_IMPACT = f"""
WITH {sql.STANDARD_BUILD}, {sql.assigned_ctes("arrivals")},
typed AS (SELECT 0 AS variant, full_path, profile_type AS active_type FROM assigned)
SELECT active_type, profile_type AS candidate_type, count(*) AS cases
FROM {sql.with_profile("typed")} GROUP BY ALL
"""
