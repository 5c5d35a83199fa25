"""DuckDB SQL equivalents of the reports in ``coppice.plans.evidence``."""

from coppice import sql_parts as sql


def _wilson_bound(rate: str, trials: str, sign: str) -> str:
    return f"""CASE WHEN {rate} = {int(sign == "+")} THEN {rate} ELSE
        ({rate} + 1.96 ** 2 / (2 * {trials})
            {sign} 1.96 * sqrt({rate} * (1 - {rate}) / {trials} + 1.96 ** 2 / (4 * {trials} ** 2))
        ) / (1 + 1.96 ** 2 / {trials}) END"""


RATE_INTERVALS = f"""
WITH {sql.STANDARD_BUILD}
SELECT path, profile_type,
    {_wilson_bound("hit_rate", "hit_known", "-")} AS hit_low,
    {_wilson_bound("hit_rate", "hit_known", "+")} AS hit_high,
    {_wilson_bound("refusal_rate", "refusal_known", "-")} AS refusal_low,
    {_wilson_bound("refusal_rate", "refusal_known", "+")} AS refusal_high,
    if(profile_type = 'risk', hit_low >= 0.12, hit_high <= 0.02 AND refusal_high <= 0.08) AS firm
FROM profiles
"""

CONCENTRATION = f"""
WITH {sql.STANDARD_BUILD}, members AS (FROM {sql.with_profile("cases")} WHERE path IS NOT NULL),
leaders AS (
    SELECT path, agency_id AS top_agency_id, count(*) AS top_rows
    FROM members WHERE agency_id IS NOT NULL GROUP BY path, agency_id
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY top_rows DESC, agency_id) = 1
)
SELECT path, profile_type, count(*) AS size, count(DISTINCT applicant_id) AS applicants,
    count(DISTINCT applicant_id) FILTER (hit) AS hit_applicants,
    count(DISTINCT agency_id) AS agencies, top_agency_id,
    max(top_rows) / count(*) AS top_agency_share,
    avg(hit::INT) FILTER ((agency_id = top_agency_id) IS NOT TRUE) AS rest_hit_rate
FROM members LEFT JOIN leaders USING (path) GROUP BY ALL
"""

MISSED_RISK_GROUPS = f"""
WITH {sql.STANDARD_BUILD}, triples AS (
    SELECT [a, b, c] AS places FROM range(1, 8) x(a), range(1, 8) y(b), range(1, 8) z(c)
    WHERE a < b AND b < c
)
SELECT list_select({sql.FEATURE_NAMES}, places) AS feature_names,
    list_select(full_path, places) AS feature_values, count(*) AS size,
    count(*) FILTER (profile_type != 'risk') AS uncovered_rows,
    avg(hit::INT) FILTER (profile_type != 'risk') AS uncovered_hit_rate
FROM {sql.with_profile("cases")}, triples
GROUP BY ALL HAVING uncovered_rows >= 25 AND uncovered_hit_rate >= 0.12::DOUBLE
"""

_TRAINING_YEARS = (
    "applications WHERE submitted_at >= '2018-01-01' AND submitted_at < '2023-01-01'"
)

BACKTEST = f"""
WITH {sql.standard_cases_cte(_TRAINING_YEARS)}, {sql.BUILD}, dated AS (
    SELECT *, 0 AS variant, {sql.PATH} AS full_path, submitted_at >= '2023-01-01' AS is_test
    FROM applications WHERE submitted_at >= '2018-01-01'
), listed AS (SELECT path, profile_type FROM profiles UNION ALL SELECT [], 'inbetween')
SELECT l.path, l.profile_type, count(*) FILTER (NOT is_test) AS train_rows,
    avg(hit::INT) FILTER (NOT is_test) AS train_hit_rate, count(*) FILTER (is_test) AS test_rows,
    avg(hit::INT) FILTER (is_test) AS test_hit_rate,
    avg(refused::INT) FILTER (is_test) AS test_refusal_rate
FROM listed l LEFT JOIN {sql.with_profile("dated")} r ON coalesce(r.path, []) = l.path GROUP BY ALL
"""

CROSS_VALIDATION = f"""
WITH folded AS (
    SELECT *, (coalesce(applicant_id, application_id) % 5 + 5) % 5 AS fold FROM applications
), {sql.standard_cases_cte("folded JOIN range(5) f(other) ON other != fold", variant="other")},
{sql.BUILD}, held_out AS (SELECT *, fold AS variant, {sql.PATH} AS full_path FROM folded)
SELECT fold::INT AS fold, profile_type, count(*) AS row_count, count(*) FILTER (hit) AS hits,
    {sql.RATES}
FROM {sql.with_profile("held_out")} GROUP BY ALL
"""
