"""DuckDB reference queries for the reports in ``coppice.plans.monitoring``."""

from coppice import sql_parts as sql

COVERAGE = f"""
WITH {sql.assigned_ctes("arrivals")}
SELECT date_trunc('month', submitted_at)::DATE AS month_start, office, profile_type,
    count(*) AS cases, count(DISTINCT profile_id) AS profiles_used,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, office) AS case_share
FROM assigned GROUP BY 1, 2, 3
"""

OPEN_WORKLOAD = f"""
WITH {sql.assigned_ctes("arrivals")}, spans AS (
    SELECT office, profile_type, submitted_at::DATE AS opened, (
        SELECT coalesce(min(decided_at)::DATE, 'infinity') FROM decisions d
        WHERE d.application_id = a.application_id) AS closed
    FROM assigned a
), days AS (
    SELECT range::DATE AS work_date FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
)
SELECT work_date, office, profile_type, count(*) AS open_cases,
    max(work_date - opened)::INT AS oldest_days
FROM spans JOIN days ON opened <= work_date AND work_date < closed GROUP BY ALL
"""

FREQUENT_UNMATCHED = f"""
WITH {sql.assigned_ctes("arrivals")}
SELECT full_path AS path, count(*) AS cases FROM assigned WHERE profile_id IS NULL
GROUP BY full_path QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()
"""

_UNPIVOTED_FEATURES = (
    f"unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.PATH}) AS value"
)

FEATURE_DRIFT = f"""
WITH recent AS (
    SELECT date_trunc('quarter', submitted_at)::DATE AS quarter_start, {_UNPIVOTED_FEATURES}
    FROM (SELECT DISTINCT * FROM arrivals)
), history AS (
    FROM (SELECT DISTINCT quarter_start FROM recent),
        (SELECT {_UNPIVOTED_FEATURES} FROM (SELECT DISTINCT * FROM applications))
), counts AS (
    SELECT quarter_start, feature,
        count(*) FILTER (is_recent) AS x, count(*) FILTER (NOT is_recent) AS y
    FROM (SELECT *, true AS is_recent FROM recent UNION ALL SELECT *, false FROM history)
    GROUP BY quarter_start, feature, value
), shares AS (
    SELECT *, (x + 0.5) / sum(x + 0.5) OVER w AS a, (y + 0.5) / sum(y + 0.5) OVER w AS b
    FROM counts WINDOW w AS (PARTITION BY quarter_start, feature)
)
SELECT quarter_start, feature, sum(x)::BIGINT AS cases, count(*) FILTER (y = 0) AS new_values,
    sum(if(y = 0, x, 0))::BIGINT AS new_value_cases, sum((a - b) * ln(a / b)) AS stability_index
FROM shares GROUP BY ALL
"""
