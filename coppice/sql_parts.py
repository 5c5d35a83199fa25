"""Shared CTEs for the DuckDB reference queries that define each job's expected output.

The queries implement the definitions directly, without optimizing for scale, so they provide an
independent check of the Spark jobs. Each input table must be registered as a view of the same name.
"""

from collections.abc import Sequence

from coppice.defaults import FEATURES, SOURCES

FEATURE_LIST = ", ".join(FEATURES)
SOURCE_LIST = ", ".join(SOURCES)
FEATURE_NAMES = str(list(FEATURES))
RATES = "avg(hit::INT) AS hit_rate, avg(refused::INT) AS refusal_rate"
STANDARD_THRESHOLDS = """2 AS chance_max_hit, 8 AS chance_max_refusal, 12 AS risk_min_hit,
    25 AS min_group_size, 3 AS min_depth"""
STANDARD_TYPE = """CASE
    WHEN hit_rate <= 0.02::DOUBLE AND refusal_rate <= 0.08::DOUBLE THEN 'chance'
    WHEN hit_rate >= 0.12::DOUBLE THEN 'risk'
    ELSE 'inbetween' END"""


def path_expr(features: Sequence[str]) -> str:
    """Build a SQL expression for the feature values as a list of strings."""
    value_exprs = (
        (
            "CASE WHEN sponsored THEN 'True' WHEN NOT sponsored THEN 'False' END"
            if name == "sponsored"
            else f"{name}::VARCHAR"
        )
        for name in features
    )
    return f"[{', '.join(value_exprs)}]"


PATH = path_expr(FEATURES)


def standard_cases_cte(relation: str = "applications", variant: str = "0") -> str:
    """Build the ``cases`` CTE, adding ``variant``, ``full_path`` and the standard thresholds."""
    return f"""cases AS (
        SELECT *, {variant} AS variant, {PATH} AS full_path, {STANDARD_THRESHOLDS} FROM {relation}
    )"""


# ``nodes`` CTE: the unpruned tree for each variant of ``cases``, excluding the root.
NODES = f"""nodes AS (
    SELECT *, CASE
        WHEN hit_rate <= chance_max_hit / 100 AND refusal_rate <= chance_max_refusal / 100
            THEN 'chance'
        WHEN hit_rate >= risk_min_hit / 100 THEN 'risk'
        ELSE 'inbetween' END AS profile_type
    FROM (
        SELECT variant, chance_max_hit, chance_max_refusal, risk_min_hit, min_group_size, min_depth,
            full_path[1:depth] AS path, depth::INT AS depth, count(*) AS size, {RATES},
            count(hit) AS hit_known, count(*) FILTER (hit) AS hits,
            count(refused) AS refusal_known, count(*) FILTER (refused) AS refusals,
            [{", ".join(f"sum({name}::INT)::BIGINT" for name in SOURCES)}] AS source_counts
        FROM (SELECT *, unnest(generate_series(1, len(full_path))) AS depth FROM cases)
        GROUP BY ALL
    )
    WHERE size >= min_group_size
)"""

# ``remaining`` and ``profiles`` CTEs. A node is ``live`` if it or a descendant is not inbetween.
# A node at ``min_depth`` or deeper collapses its subtree if all live descendants share its type.
PRUNING = """lineage AS (
    SELECT variant, path, profile_type, path[1:depth] AS above
    FROM (SELECT variant, path, profile_type, unnest(generate_series(1, len(path))) AS depth
          FROM nodes)
), live AS (
    SELECT variant, above AS path FROM lineage WHERE profile_type != 'inbetween' GROUP BY ALL
), absorbing AS (
    SELECT n.variant, n.path AS above
    FROM nodes n JOIN (FROM lineage SEMI JOIN live USING (variant, path)) l
        ON l.variant = n.variant AND l.above = n.path
    WHERE n.depth >= n.min_depth
    GROUP BY ALL HAVING bool_and(l.profile_type = n.profile_type)
), remaining AS (
    FROM nodes SEMI JOIN live USING (variant, path)
    ANTI JOIN (FROM lineage SEMI JOIN absorbing USING (variant, above) WHERE len(above) < len(path))
        USING (variant, path)
), profiles AS (
    FROM remaining ANTI JOIN (SELECT variant, path[1:depth - 1] AS path FROM remaining)
        USING (variant, path)
    WHERE depth >= min_depth
)"""

BUILD = f"{NODES}, {PRUNING}"
STANDARD_BUILD = f"{standard_cases_cte()}, {BUILD}"


def with_profile(relation: str) -> str:
    """Build a subquery that adds the matching profile's ``path`` and type to each row.

    ``relation`` must have ``variant`` and ``full_path`` columns.
    """
    return f"""(
        SELECT r.*, m.path, coalesce(m.profile_type, 'inbetween') AS profile_type
        FROM {relation} r LEFT JOIN (
            SELECT c.variant, c.full_path, p.path, p.profile_type
            FROM (SELECT DISTINCT variant, full_path,
                      unnest(generate_series(1, len(full_path))) AS d
                  FROM {relation}) c
            JOIN profiles p ON p.variant = c.variant AND p.path = c.full_path[1:c.d]
        ) m USING (variant, full_path)
    )"""


def deduplicated_cte(table: str) -> str:
    """Build the ``incoming`` CTE: deduplicated applications from ``table``, with ``full_path``."""
    return f"incoming AS (SELECT DISTINCT *, {PATH} AS full_path FROM {table})"


def matching_ctes(relation: str = "incoming") -> str:
    """Build CTEs that match each full path in ``relation`` against the published rules.

    ``matches`` contains every match, and ``winners`` the most specific per path and profile set.
    """
    return f"""rules AS (
        SELECT profile_id, profile_type, created_at, len(features) AS entries,
            [list_position({FEATURE_NAMES}, entry.name) FOR entry IN features] AS places,
            [entry.value FOR entry IN features] AS wanted
        FROM published_profiles WHERE entries > 0 AND list_count(places) = entries
    ), matches AS (
        FROM rules JOIN (
            SELECT *, list_select(full_path, places) AS wanted
            FROM (SELECT DISTINCT full_path FROM {relation}), (SELECT DISTINCT places FROM rules)
        ) USING (places, wanted)
    ), winners AS (
        FROM matches QUALIFY 1 = row_number() OVER (
            PARTITION BY full_path, created_at ORDER BY entries DESC, profile_id)
    )"""


IS_ACTIVE_SET = "created_at = (SELECT max(created_at) FROM published_profiles)"


def assigned_ctes(table: str) -> str:
    """Build the CTEs for ``assigned``: deduplicated applications matched against the active set."""
    return f"""{deduplicated_cte(table)}, {matching_ctes()}, assigned AS (
        SELECT i.*, profile_id, coalesce(profile_type, 'inbetween') AS profile_type,
            coalesce(entries, 0)::INT AS depth
        FROM incoming i LEFT JOIN (FROM winners WHERE {IS_ACTIVE_SET}) USING (full_path)
    )"""


# ``assigned`` CTE: deduplicated arrivals matched against the set active at submission time.
ASSIGNED_AS_OF = f"""{deduplicated_cte("arrivals")}, {matching_ctes()}, assigned AS (
    SELECT i.*, profile_id, coalesce(profile_type, 'inbetween') AS profile_type
    FROM (SELECT *,
              (SELECT max(created_at) FROM published_profiles WHERE created_at <= submitted_at)
              AS created_at FROM incoming) i
    LEFT JOIN winners USING (full_path, created_at)
)"""

RELEASES = """releases AS (
    SELECT created_at, row_number() OVER w AS number,
        lag(created_at) OVER w AS previous_at, lead(created_at) OVER w AS next_at
    FROM (SELECT DISTINCT created_at FROM published_profiles) WINDOW w AS (ORDER BY created_at)
)"""

LATEST_DECISIONS = """latest AS (
    FROM decisions QUALIFY 1 = row_number() OVER (
        PARTITION BY application_id ORDER BY decided_at DESC, decision_id DESC)
)"""

KNOWN_SOURCE_REPORTS = """reports AS (
    SELECT DISTINCT * FROM hit_reports SEMI JOIN hit_sources USING (source)
)"""

# ``known`` CTE: a summary of the ``reports`` for each ``assigned`` application as of its receipt.
SOURCE_MATCHES = """known AS (
    SELECT application_id, profile_type, count(hit_id) AS reports,
        list_sort(list_distinct(list(source))) AS sources, max(reported_at) AS last_reported_at,
        count(hit_id) = 0 AS profile_decides
    FROM assigned a
    LEFT JOIN reports r ON r.applicant_id = a.applicant_id AND reported_at <= received_at
    GROUP BY application_id, profile_type
)"""

TRACKS = """scored AS (
    SELECT *, profile_points + source_points AS score FROM (
        SELECT *,
            (SELECT coalesce(sum(weight), 0)::BIGINT FROM score_weights WHERE factor = profile_type)
                AS profile_points,
            (SELECT coalesce(sum(weight), 0)::BIGINT FROM score_weights WHERE factor IN sources)
                AS source_points
        FROM known)
), tracked AS (
    SELECT *, (SELECT track FROM track_limits WHERE coalesce(min_score <= score, true)
               ORDER BY min_score DESC NULLS LAST LIMIT 1) AS track
    FROM scored
)"""
