"""DuckDB reference queries for the jobs in ``coppice.plans.trees``."""

from coppice import sql_parts as sql

TREE_NODES = f"""
WITH {sql.standard_cases_cte()}, {sql.NODES}
SELECT path, depth, size, hit_rate, refusal_rate,
    CASE WHEN hit_known > 0 THEN hits END AS hit_count, source_counts, profile_type
FROM nodes
UNION ALL
SELECT [], 0, count(*), NULL, NULL, NULL, NULL, 'inbetween' FROM applications
"""

_VALUE_ORDER = """
    path[1] NULLS FIRST, path[2] NULLS FIRST, path[3] NULLS FIRST, path[4] NULLS FIRST,
    path[5]::INT NULLS FIRST, path[6] NULLS FIRST, path[7] NULLS FIRST"""

NODE_NUMBERS = f"""
WITH numbered AS (
    SELECT path, depth, row_number() OVER (ORDER BY depth, {_VALUE_ORDER}) - 1 AS node_number,
        row_number() OVER (PARTITION BY depth ORDER BY {_VALUE_ORDER}) AS layer_position
    FROM ({TREE_NODES})
)
SELECT n.*, p.node_number AS parent_number
FROM numbered n LEFT JOIN numbered p ON p.depth = n.depth - 1 AND p.path = list_slice(n.path, 1, -2)
"""

UNDERSIZED_GROUPS = f"""
WITH pieces AS (
    SELECT {sql.PATH}[1:depth] AS path, {sql.FEATURE_NAMES}[depth + 1] AS next_feature,
        {sql.PATH}[depth + 1] AS value, count(*) AS size, count(*) FILTER (hit) AS hits
    FROM applications, range(7) AS layers(depth) GROUP BY ALL
)
SELECT path, next_feature, count(*) FILTER (size >= 25) AS kept_groups,
    count(*) FILTER (size < 25) AS cut_groups, (sum(size) FILTER (size < 25))::BIGINT AS cut_rows,
    (sum(hits) FILTER (size < 25))::BIGINT AS cut_hits
FROM pieces SEMI JOIN ({TREE_NODES}) USING (path)
GROUP BY ALL HAVING cut_groups > 0
"""

NODE_FATES = f"""
WITH {sql.STANDARD_BUILD}, branches AS (
    SELECT DISTINCT above AS path FROM lineage SEMI JOIN profiles USING (path)
)
SELECT n.path, n.depth, n.size, n.hit_rate, n.refusal_rate, n.profile_type, CASE
    WHEN r.path IS NULL THEN if(n.profile_type = 'inbetween', 'neutral', 'merged')
    WHEN p.path IS NOT NULL THEN 'profile'
    WHEN b.path IS NOT NULL THEN 'branch'
    ELSE 'shallow' END AS fate
FROM nodes n LEFT JOIN remaining r ON r.path = n.path
LEFT JOIN profiles p ON p.path = n.path LEFT JOIN branches b ON b.path = n.path
"""

PRUNING_SUMMARY = f"""
SELECT depth, profile_type, fate, count(*) AS nodes, sum(size)::BIGINT AS row_count
FROM ({NODE_FATES}) GROUP BY ALL
"""

BANDED_TREE = f"""
WITH cuts AS (SELECT quantile_disc(declared_funds, [0.25, 0.5, 0.75]) AS points FROM applications),
banded AS (
    SELECT *, 1 + list_sum([(point < declared_funds)::INT FOR point IN points]) AS band
    FROM applications, cuts
), cases AS (
    SELECT *, 0 AS variant, {sql.STANDARD_THRESHOLDS},
        {sql.path_expr(["purpose", "band", "office", "sponsored"])} AS full_path
    FROM banded
), {sql.NODES}
SELECT path, size, hit_rate, refusal_rate, profile_type FROM nodes
"""

SHRUNK_RATES = f"""
WITH RECURSIVE {sql.standard_cases_cte()}, {sql.NODES}, shrunk(path, known_rows, hits, shrunk_rate) AS (
    SELECT []::VARCHAR[], count(hit), count(*) FILTER (hit), avg(hit::INT) FROM applications
    UNION ALL
    SELECT n.path, n.hit_known, n.hits, (n.hits + 50 * shrunk_rate) / (n.hit_known + 50)
    FROM nodes n JOIN shrunk s ON s.path = n.path[1:n.depth - 1]
)
FROM shrunk
"""
