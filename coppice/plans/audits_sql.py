"""DuckDB reference queries for the audits in ``coppice.plans.audits``."""

from coppice import sql_parts as sql
from coppice.defaults import FEATURES

GROUP_DISPARITY = f"""
WITH {sql.assigned_ctes("applications")}, marked AS (
    SELECT *, (profile_type = 'risk')::INT AS is_risk FROM assigned
)
SELECT audit_group, count(*) AS cases, avg((profile_type = 'chance')::INT) AS chance_share,
    avg(is_risk) AS risk_share,
    avg(is_risk) / (SELECT nullif(avg(o.is_risk), 0) FROM marked o
                    WHERE o.audit_group IS DISTINCT FROM m.audit_group) AS risk_ratio,
    avg(is_risk) FILTER (NOT hit AND NOT refused) AS false_alarm_rate,
    avg(1 - is_risk) FILTER (hit) AS miss_rate
FROM marked m GROUP BY audit_group
"""

_AUDITED_COLUMNS = [*FEATURES, "audit_group"]

ASSOCIATIONS = f"""
WITH texts AS (SELECT DISTINCT application_id, {sql.path_expr(_AUDITED_COLUMNS)} AS path FROM applications),
pairs AS (FROM range(1, 9) x(a), range(1, 9) y(b) WHERE a < b),
margins AS (SELECT place, path[place] AS value, count(*) AS n FROM texts, range(1, 9) p(place)
            GROUP BY ALL),
observed AS (SELECT a, b, [path[a], path[b]] AS cell, count(*) AS n FROM texts, pairs GROUP BY ALL),
crossed AS (
    SELECT r.place AS a, c.place AS b, [r.value, c.value] AS cell,
        r.n * c.n / (SELECT count(*) FROM texts) AS expected
    FROM margins r JOIN margins c ON r.place < c.place
), statistics AS (
    SELECT a, b, (SELECT count(*) FROM margins WHERE place = a) AS first_values,
        (SELECT count(*) FROM margins WHERE place = b) AS second_values,
        sum((coalesce(n, 0) - expected) ** 2 / expected) AS statistic
    FROM pairs LEFT JOIN crossed USING (a, b) LEFT JOIN observed USING (a, b, cell) GROUP BY a, b
)
SELECT {_AUDITED_COLUMNS}[a] AS first_column, {_AUDITED_COLUMNS}[b] AS second_column, first_values, second_values,
    if(least(first_values, second_values) < 2, 0, statistic) AS chi_square,
    sqrt(statistic / (SELECT count(*) FROM texts)
        / nullif(least(first_values, second_values) - 1, 0))
        AS cramers_v
FROM statistics
"""

FEATURE_VALUE_STATS = f"""
SELECT feature, feature_value, count(*) AS row_count, {sql.RATES},
    first(feature_value) OVER (
        PARTITION BY feature, lower(nfc_normalize(trim(feature_value, ' ')))
        ORDER BY count(*) DESC, feature_value) AS main_spelling
FROM (
    SELECT unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.PATH}) AS feature_value, hit, refused
    FROM applications
)
GROUP BY feature, feature_value
"""

FEATURE_FLIPS = f"""
WITH {sql.deduplicated_cte("arrivals")}, commonest AS (
    SELECT place, {sql.FEATURE_NAMES}[place] AS feature, full_path[place] AS common_value
    FROM incoming, range(1, 8) p(place) WHERE common_value IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY 1 = row_number() OVER (PARTITION BY place ORDER BY count(*) DESC,
        CASE WHEN feature = 'stay_band' THEN try_cast(common_value AS INT) END, common_value)
), flipped AS (
    SELECT feature, common_value, full_path AS old_path,
        full_path[1:place - 1] || [common_value] || full_path[place + 1:] AS new_path
    FROM incoming JOIN commonest ON full_path[place] IS DISTINCT FROM common_value
), {sql.matching_ctes("(SELECT unnest([old_path, new_path]) AS full_path FROM flipped)")},
active AS (FROM winners WHERE {sql.IS_ACTIVE_SET})
SELECT feature, coalesce(o.profile_type, 'inbetween') AS old_type,
    coalesce(n.profile_type, 'inbetween') AS new_type, common_value, count(*) AS cases
FROM flipped
LEFT JOIN active o ON o.full_path = old_path LEFT JOIN active n ON n.full_path = new_path
GROUP BY ALL
"""
