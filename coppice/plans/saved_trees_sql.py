"""DuckDB reference queries for the jobs in ``coppice.plans.saved_trees``."""

from coppice import sql_parts as sql
from coppice.plans.trees_sql import NODE_NUMBERS, TREE_NODES

# ``reached``: nodes reachable from a root, with paths. ``lineage``: (node, ancestor or self) pairs.
_REACHABLE_NODES = """reached AS (
    SELECT *, 0 AS depth, [node_id] AS node_path,
        []::VARCHAR[] AS name_path, []::VARCHAR[] AS value_path
    FROM saved_trees WHERE parent_id IS NULL
    UNION ALL
    SELECT n.*, depth + 1, list_append(node_path, n.node_id),
        list_append(name_path, n.feature), list_append(value_path, n.feature_value)
    FROM saved_trees n JOIN reached p ON p.tree_id = n.tree_id AND p.node_id = n.parent_id
), lineage AS (
    SELECT node_id, profile_type, depth, unnest(node_path) AS above FROM reached
)"""

_LIVE_NODES = """live AS (
    FROM reached WHERE node_id IN (SELECT above FROM lineage WHERE profile_type != 'inbetween')
)"""


def _is_leaf(table: str) -> str:
    return f"node_id NOT IN (SELECT parent_id FROM {table} WHERE parent_id IS NOT NULL)"


# ``remaining``: live nodes, excluding descendants of a node whose live subtree has a single type.
_PRUNED = f"""{_REACHABLE_NODES}, {_LIVE_NODES}, absorbing AS (
    SELECT above FROM (FROM lineage SEMI JOIN live USING (node_id)) l
    JOIN reached n ON n.node_id = l.above
    WHERE n.depth >= 3 GROUP BY above HAVING bool_and(l.profile_type = n.profile_type)
), kept AS (
    FROM live ANTI JOIN (FROM lineage SEMI JOIN absorbing USING (above) WHERE above != node_id)
        USING (node_id)
), remaining AS (SELECT *, {_is_leaf("kept")} AS is_leaf FROM kept)"""

TREE_ERRORS = f"""
WITH RECURSIVE {_REACHABLE_NODES}, links AS (
    SELECT n.node_id, p.node_id AS above, n.total_count
    FROM saved_trees n JOIN saved_trees p ON p.tree_id = n.tree_id AND p.node_id = n.parent_id
), climbed AS (
    SELECT node_id, above FROM links ANTI JOIN reached USING (node_id)
    UNION
    SELECT c.node_id, l.above FROM climbed c JOIN links l ON l.node_id = c.above
)
SELECT node_id, CASE
    WHEN node_id NOT IN (SELECT node_id FROM links) THEN 'orphan'
    WHEN node_id IN (SELECT node_id FROM climbed WHERE above = node_id) THEN 'loop'
    ELSE 'detached' END AS fault, tree_id
FROM saved_trees ANTI JOIN reached USING (node_id)
UNION ALL
SELECT node_id, 'overfull', tree_id FROM saved_trees n
WHERE total_count < (SELECT sum(total_count) FROM links WHERE above = n.node_id)
"""

CHILD_STATISTICS = """
WITH marked AS (
    SELECT *, NOT EXISTS (
        FROM saved_trees g WHERE g.tree_id = c.tree_id AND g.parent_id = c.node_id) AS is_leaf
    FROM saved_trees c
)
SELECT p.node_id, p.tree_id, count(*) AS children, count(*) FILTER (is_leaf) AS leaf_children,
    sum(c.total_count)::BIGINT AS child_cases,
    list_sort(list(DISTINCT c.profile_type)) AS child_types,
    bool_and(is_leaf AND c.profile_type = p.profile_type) AS uniform
FROM saved_trees p JOIN marked c ON c.tree_id = p.tree_id AND c.parent_id = p.node_id
GROUP BY ALL
"""

NODE_PATHS = f"""
WITH RECURSIVE {_REACHABLE_NODES}, subtrees AS (
    SELECT above, count(*) - 1 AS descendants, count(*) FILTER (is_leaf) AS leaves
    FROM (SELECT *, {_is_leaf("reached")} AS is_leaf FROM lineage) GROUP BY above
)
SELECT node_id, tree_id, depth, node_path, value_path, descendants, leaves
FROM reached JOIN subtrees ON above = node_id
"""

WITHOUT_NEUTRAL_SUBTREES = f"""
WITH RECURSIVE {_REACHABLE_NODES}, {_LIVE_NODES}
SELECT node_id, tree_id, depth, profile_type, {_is_leaf("live")} AS is_leaf FROM live
"""

WITHOUT_SHALLOW_LEAVES = f"""
WITH RECURSIVE {_REACHABLE_NODES}, kept AS (
    FROM reached WHERE node_id IN (SELECT above FROM lineage WHERE depth >= 3)
        OR (depth = 0 AND {_is_leaf("reached")})
)
SELECT node_id, tree_id, parent_id, depth, {_is_leaf("kept")} AS is_leaf FROM kept
"""

NODE_PRUNING_STATUSES = f"""
WITH RECURSIVE {_PRUNED}
SELECT node_id, n.tree_id, n.depth, CASE
    WHEN is_leaf THEN 'leaf'
    WHEN NOT is_leaf THEN 'branch'
    WHEN n.profile_type = 'inbetween' THEN 'neutral'
    ELSE 'merged' END AS fate
FROM reached n LEFT JOIN remaining USING (node_id)
"""

EXPORTED_PROFILES = f"""
WITH RECURSIVE {_PRUNED}
SELECT node_id, tree_id,
    row_number() OVER (PARTITION BY tree_id ORDER BY node_id) - 1 AS profile_index,
    name_path AS feature_names, value_path AS feature_values, profile_type, total_count AS size,
    hit_percentage / 100 AS hit_rate, refusal_percentage / 100 AS refusal_rate, hit_counts
FROM remaining WHERE is_leaf AND depth >= 3
"""

ABSORBED_NODES = f"""
WITH RECURSIVE {_PRUNED}, nearest AS (
    SELECT l.node_id, above, l.depth - r.depth AS levels_up,
        CASE WHEN is_leaf AND r.depth >= 3 THEN r.profile_type END AS leaf_type
    FROM lineage l JOIN remaining r ON r.node_id = l.above
    QUALIFY row_number() OVER (PARTITION BY l.node_id ORDER BY r.depth DESC) = 1
)
SELECT node_id, tree_id, above AS absorbed_by, levels_up,
    coalesce(leaf_type, 'inbetween') AS final_type, final_type != profile_type AS type_changed
FROM reached ANTI JOIN remaining USING (node_id) LEFT JOIN nearest USING (node_id)
"""

GROWN_TREE = f"""
WITH free_ids AS (
    SELECT coalesce(max(tree_id), 0) + 1 AS tree_id, coalesce(max(node_id), 0) + 1 AS root_id
    FROM saved_trees
)
SELECT root_id + node_number AS node_id, tree_id, root_id + parent_number AS parent_id,
    {sql.FEATURE_NAMES}[depth] AS feature, path[depth] AS feature_value, profile_type,
    size AS total_count, 100 * hit_rate AS hit_percentage,
    100 * refusal_rate AS refusal_percentage, source_counts AS hit_counts
FROM ({TREE_NODES}) JOIN ({NODE_NUMBERS}) USING (path, depth), free_ids
"""
