"""DuckDB reference queries for the jobs in ``coppice.plans.releasing``."""

from coppice import sql_parts as sql

_LATEST_VERSION = "(SELECT max(version) FROM dataset_versions)"

ASSIGNMENTS_AFTER_RELEASE = f"""
WITH {sql.assigned_ctes("arrivals")}, {sql.STANDARD_BUILD}, marked AS (
    SELECT *, is_open AND EXISTS (FROM profiles) AS moves
    FROM (SELECT *, application_id NOT IN (SELECT application_id FROM decisions) AS is_open
          FROM assigned)
)
SELECT application_id, is_open, a.profile_type AS old_type, a.profile_type, depth, size, dataset,
    dataset_version
FROM marked a LEFT JOIN published_profiles USING (profile_id) WHERE NOT moves
UNION ALL
SELECT application_id, true, a.profile_type, coalesce(p.profile_type, 'inbetween'),
    coalesce(p.depth, 0), size, if(size > 0, 'applications', NULL), if(size > 0, {_LATEST_VERSION}, NULL)
FROM marked a
JOIN {sql.with_profile("(SELECT *, 0 AS variant FROM incoming)")} USING (application_id)
LEFT JOIN profiles p USING (path) WHERE moves
"""

REPRODUCED_PROFILES = f"""
WITH cases AS (
    SELECT * REPLACE (if(variant = 2, src_1, hit) AS hit, if(variant = 1, 5, 3) AS min_depth)
    FROM (SELECT *, {sql.PATH} AS full_path, {sql.STANDARD_THRESHOLDS}
          FROM applications, range(3) AS variants(variant))
), {sql.BUILD}
SELECT min_depth, if(variant = 2, 'src_1', 'hit') AS hit_column, 'refused' AS refusal_column,
    {_LATEST_VERSION} AS dataset_version, path, profile_type, size, hit_rate, refusal_rate,
    true AS reproduced
FROM profiles
"""

PROFILE_ERRORS = """
WITH parsed AS (
    SELECT *, try_cast(parameter_set AS JSON) AS stored,
        [if(json_type(stored, key) IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
            try_cast(stored ->> key AS DOUBLE), NULL)
         FOR key IN ['chance_max_hit_percentage_threshold',
            'chance_max_refusal_percentage_threshold', 'risk_min_hit_percentage_threshold',
            'minimal_groupsize']] AS limits,
        stored ->> '$.features_ordered[*]' AS names,
        coalesce(list_count(limits) = 4 AND json_type(stored, 'features_ordered') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(stored, '$.features_ordered[*]')), false)
            AS readable,
        [entry.name FOR entry IN features] AS named, nullif(hit_percentage, 'NaN') AS hit_rate
    FROM published_profiles
), checked AS (
    SELECT profile_id, created_at, unnest([
        if(NOT readable, 'bad_parameters', NULL),
        if(len(named) < 3, 'too_shallow', NULL),
        if(size IS NULL OR hit_percentage IS NULL, 'no_statistics', NULL),
        if(readable AND (list_unique(named) < len(named)
            OR list_sort(named) != list_sort(names[:len(named)])), 'off_order', NULL),
        if(readable AND size < limits[4], 'too_small', NULL),
        if(readable AND hit_percentage IS NOT NULL AND profile_type != CASE
            WHEN hit_rate <= limits[1] / 100 AND refusal_percentage <= limits[2] / 100 THEN 'chance'
            WHEN hit_rate >= limits[3] / 100 THEN 'risk' ELSE 'inbetween' END, 'wrong_type', NULL)
    ]) AS fault
    FROM parsed
)
SELECT profile_id, fault, created_at FROM checked WHERE fault IS NOT NULL
"""

REFUSALS_AROUND_RELEASES = f"""
WITH {sql.deduplicated_cte("arrivals")}, {sql.matching_ctes()}, {sql.RELEASES}, {sql.LATEST_DECISIONS},
around AS (
    SELECT r.*, full_path, outcome = 'refused' AS refused, submitted_at >= created_at AS is_after
    FROM incoming JOIN latest USING (application_id)
    JOIN releases r ON submitted_at >= previous_at AND submitted_at < coalesce(next_at, 'infinity')
    WHERE outcome IN ('approved', 'refused')
), moves AS (
    SELECT a.created_at, coalesce(o.profile_type, 'inbetween') AS old_type,
        coalesce(n.profile_type, 'inbetween') AS new_type,
        count(*) FILTER (NOT is_after) AS cases_before, count(*) FILTER (is_after) AS cases_after,
        avg(refused::INT) FILTER (NOT is_after) AS refusal_before,
        avg(refused::INT) FILTER (is_after) AS refusal_after,
        refusal_after / nullif(refusal_before, 0) AS refusal_ratio
    FROM around a
    LEFT JOIN winners o ON o.full_path = a.full_path AND o.created_at = a.previous_at
    LEFT JOIN winners n ON n.full_path = a.full_path AND n.created_at = a.created_at
    GROUP BY 1, 2, 3
)
SELECT m.*, m.refusal_ratio / nullif(same.refusal_ratio, 0) AS relative_ratio
FROM moves m LEFT JOIN (FROM moves WHERE old_type = new_type) same USING (created_at, old_type)
"""
