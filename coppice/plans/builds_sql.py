"""DuckDB reference queries for the jobs in ``coppice.plans.builds``."""

from coppice import sql_parts as sql
from coppice.plans.case_data_sql import PREPARED_CASES

PROFILES = f"""
WITH {sql.STANDARD_BUILD}
SELECT path, depth, profile_type, size, hit_rate, refusal_rate, source_counts,
    (SELECT max(version) FROM dataset_versions) AS dataset_version
FROM profiles
"""

PROFILES_OF_PREPARED_CASES = f"""
WITH prepared AS ({PREPARED_CASES}), {sql.standard_cases_cte("prepared")}, {sql.BUILD}
SELECT path, profile_type, size, new_cases, hit_rate, refusal_rate, source_counts
FROM profiles JOIN (
    SELECT path, count(*) FILTER (origin = 'new') AS new_cases
    FROM {sql.with_profile("cases")} GROUP BY path
) USING (path)
"""

_LAST_FIVE_YEARS = (
    "applications WHERE submitted_at >= '2019-01-01' AND submitted_at < '2024-01-01'"
)

FRESH_ASSIGNMENTS = f"""
WITH {sql.standard_cases_cte(_LAST_FIVE_YEARS)}, {sql.BUILD}, {sql.deduplicated_cte("arrivals")}
SELECT application_id, a.path, a.profile_type, size, hit_rate, refusal_rate
FROM {sql.with_profile("(SELECT *, 0 AS variant FROM incoming)")} a
LEFT JOIN profiles p ON p.path = a.path
"""

PROFILES_PER_PARAMETER_SET = f"""
WITH valid AS (
    FROM parameter_sets
    WHERE len(features_ordered) > 0
        AND len(list_intersect(features_ordered, {sql.FEATURE_NAMES})) = len(features_ordered)
        AND chance_max_hit BETWEEN 0 AND 100 AND chance_max_refusal BETWEEN 0 AND 100
        AND risk_min_hit BETWEEN 0 AND 100 AND min_group_size >= 1 AND min_depth >= 0
), cases AS (
    SELECT *, set_id AS variant,
        [{sql.PATH}[list_position({sql.FEATURE_NAMES}, name)] FOR name IN features_ordered]
            AS full_path
    FROM applications, valid
), {sql.BUILD}
SELECT variant AS set_id, path, profile_type, size, hit_rate, refusal_rate FROM profiles
"""

_QUARTERLY_WINDOWS = """applications
    JOIN generate_series(DATE '2022-04-01', DATE '2024-01-01', INTERVAL 3 MONTH) AS quarters(as_of)
    ON submitted_at >= as_of - INTERVAL 5 YEAR AND submitted_at < as_of"""

QUARTERLY_PROFILES = f"""
WITH {sql.standard_cases_cte(_QUARTERLY_WINDOWS, variant="as_of::DATE")}, {sql.BUILD}
SELECT variant AS as_of, path, profile_type, size, hit_rate, refusal_rate FROM profiles
"""
