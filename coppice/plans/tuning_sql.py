"""DuckDB reference queries for the jobs in ``coppice.plans.tuning``."""

from coppice import sql_parts as sql
from coppice.defaults import SOURCES


def _sum_for_type(value: str, profile_type: str) -> str:
    return f"coalesce(sum({value}) FILTER (profile_type = '{profile_type}'), 0)::BIGINT"


THRESHOLD_GRID = f"""
WITH grid AS (
    SELECT *, [chance_max_hit, chance_max_refusal, risk_min_hit, min_group_size] AS variant
    FROM (VALUES (1), (2), (3)) a(chance_max_hit), (VALUES (5), (8)) b(chance_max_refusal),
        (VALUES (10), (12), (15)) c(risk_min_hit), (VALUES (25), (100)) d(min_group_size)
), cases AS (SELECT *, 3 AS min_depth, {sql.PATH} AS full_path FROM applications, grid), {sql.BUILD}
SELECT g.* EXCLUDE (variant),
    {_sum_for_type("1", "chance")} AS chance_profiles, {_sum_for_type("1", "risk")} AS risk_profiles,
    {_sum_for_type("size", "chance")} AS chance_rows, {_sum_for_type("size", "risk")} AS risk_rows,
    {_sum_for_type("hits", "chance")} AS chance_hits, {_sum_for_type("hits", "risk")} AS risk_hits
FROM grid g LEFT JOIN profiles USING (variant) GROUP BY ALL
"""

LOWEST_FITTING_THRESHOLDS = f"""
WITH cases AS (
    SELECT *, 2 AS chance_max_hit, 8 AS chance_max_refusal, variant AS risk_min_hit,
        25 AS min_group_size, 3 AS min_depth, {sql.PATH} AS full_path
    FROM applications, range(3, 51) AS thresholds(variant)
), {sql.BUILD}, totals AS (
    SELECT variant::INT AS risk_min_hit, {_sum_for_type("1", "risk")} AS risk_profiles,
        {_sum_for_type("size", "risk")} AS risk_rows, {_sum_for_type("hits", "risk")} AS risk_hits
    FROM range(3, 51) AS thresholds(variant) LEFT JOIN profiles USING (variant) GROUP BY ALL
)
SELECT capacity, totals.*
FROM (SELECT unnest([2, 5, 10, 20]) AS capacity, (SELECT count(*) FROM applications) AS all_rows)
LEFT JOIN totals ON 100 * risk_rows <= capacity * all_rows
QUALIFY row_number() OVER (PARTITION BY capacity ORDER BY risk_min_hit) = 1
"""

FEATURE_ABLATION = f"""
WITH variants AS (SELECT unnest(list_append({sql.FEATURE_NAMES}, 'nothing')) AS variant),
cases AS (
    SELECT *, {sql.STANDARD_THRESHOLDS}, {sql.PATH} AS whole_path,
        list_where({sql.PATH}, [name != variant FOR name IN {sql.FEATURE_NAMES}]) AS full_path
    FROM applications, variants
), {sql.BUILD}, typed AS (FROM {sql.with_profile("cases")}), per_profile AS (
    SELECT variant,
        {_sum_for_type("1", "chance")} AS chance_profiles, {_sum_for_type("1", "risk")} AS risk_profiles
    FROM variants LEFT JOIN profiles USING (variant) GROUP BY ALL
), per_row AS (
    SELECT variant, {_sum_for_type("1", "chance")} AS chance_rows, {_sum_for_type("1", "risk")} AS risk_rows,
        {_sum_for_type("hit::INT", "risk")} AS risk_hits,
        count(*) FILTER (profile_type != old_type) AS changed_rows
    FROM variants LEFT JOIN typed USING (variant) LEFT JOIN (
        SELECT DISTINCT whole_path, profile_type AS old_type FROM typed WHERE variant = 'nothing'
    ) USING (whole_path) GROUP BY ALL
)
SELECT variant AS left_out, * EXCLUDE (variant) FROM per_profile JOIN per_row USING (variant)
WHERE variant != 'nothing'
"""

_LEAVE_ONE_SOURCE_OUT = f"""(
    SELECT * REPLACE (if(hit AND reporters = [left_out], false, hit) AS hit)
    FROM (
        SELECT *, list_where({list(SOURCES)}, [flag IS TRUE FOR flag IN [{sql.SOURCE_LIST}]])
            AS reporters FROM applications
    ), (SELECT unnest({[*SOURCES, "nothing"]}) AS left_out)
)"""

SOURCE_ABLATION = f"""
WITH {sql.standard_cases_cte(_LEAVE_ONE_SOURCE_OUT, variant="left_out")}, {sql.BUILD},
typed AS (FROM {sql.with_profile("cases")})
SELECT left_out, old_type, profile_type AS new_type, count(*) AS row_count
FROM typed JOIN (
    SELECT DISTINCT full_path, profile_type AS old_type FROM typed WHERE variant = 'nothing'
) USING (full_path)
WHERE variant != 'nothing' GROUP BY ALL
"""
