"""DuckDB SQL equivalents of the reports in ``coppice.plans.follow_up``."""

from coppice import sql_parts as sql

_APPROVALS = f"""{sql.deduplicated_cte("arrivals")}, {sql.LATEST_DECISIONS}, {sql.KNOWN_SOURCE_REPORTS},
approvals AS (FROM incoming JOIN latest USING (application_id) WHERE outcome = 'approved')"""

HITS_AFTER_APPROVAL = f"""
WITH {_APPROVALS}
SELECT application_id, source, decided_at AS approved_at, count(*) AS hits,
    min(occurred_at) AS first_hit_at,
    min(occurred_at::DATE - decided_at::DATE)::INT AS days_to_first
FROM approvals JOIN reports USING (applicant_id) WHERE occurred_at > decided_at GROUP BY ALL
"""

_CASE_OUTCOMES = f"""{sql.LATEST_DECISIONS}, {sql.KNOWN_SOURCE_REPORTS}, followed AS (
    SELECT *, date_trunc('quarter', submitted_at)::DATE AS quarter_start,
        outcome = 'refused' AS was_refused,
        CASE outcome WHEN 'refused' THEN false WHEN 'approved' THEN EXISTS (
            FROM reports r WHERE r.applicant_id = a.applicant_id AND occurred_at > decided_at
        ) END AS had_hit
    FROM assigned a
    LEFT JOIN (FROM latest WHERE outcome IN ('approved', 'refused')) USING (application_id)
)"""

_OUTCOME_AGGREGATES = """count(*) AS cases,
    count(decided_at) AS decided, count(*) FILTER (was_refused) AS refused,
    count(*) FILTER (had_hit) AS with_hit, avg(was_refused::INT) AS refusal_rate,
    avg(had_hit::INT) AS hit_rate,
    avg(epoch_us(decided_at) - epoch_us(submitted_at)) / 86400e6 AS mean_days"""

REALISED_OUTCOMES = f"""
WITH {sql.ASSIGNED_AS_OF}, {_CASE_OUTCOMES}
SELECT quarter_start, profile_type, {_OUTCOME_AGGREGATES} FROM followed GROUP BY ALL
"""

OUTCOMES_PER_TRACK = f"""
WITH {sql.ASSIGNED_AS_OF}, {_CASE_OUTCOMES}, {sql.SOURCE_MATCHES}, {sql.TRACKS}
SELECT quarter_start, track, profile_decides, {_OUTCOME_AGGREGATES}
FROM followed JOIN tracked USING (application_id) GROUP BY ALL
"""

# Training data for the score weights. The regression itself cannot be expressed in SQL.
FACTORS_PER_CASE = f"""
WITH {sql.ASSIGNED_AS_OF}, {_CASE_OUTCOMES}, {sql.SOURCE_MATCHES}
SELECT f.profile_type, sources, was_refused OR had_hit AS is_adverse
FROM followed f JOIN known USING (application_id) WHERE decided_at IS NOT NULL
"""

HIT_MATURITY = f"""
WITH {_APPROVALS}, ended AS (
    SELECT purpose, decided_at, (
        SELECT min(occurred_at) FROM reports r WHERE r.applicant_id = a.applicant_id
            AND occurred_at > decided_at AND occurred_at < '2026-01-01') AS hit_at
    FROM approvals a WHERE decided_at < '2026-01-01'
), followed AS (
    SELECT *, (epoch_us(coalesce(hit_at, '2026-01-01')) - epoch_us(decided_at))
        // (30 * 86400000000) AS last_period
    FROM ended
), periods AS (
    SELECT purpose, period::INT AS period_index, count(*) AS at_risk,
        count(hit_at) FILTER (period = last_period) AS first_hits
    FROM (SELECT *, unnest(generate_series(0, last_period)) AS period FROM followed) GROUP BY ALL
)
SELECT *, 1 - product(1 - first_hits / at_risk) OVER (PARTITION BY purpose ORDER BY period_index)
    AS cumulative_hit_rate
FROM periods
"""

PRIOR_RATES = f"""
WITH records AS (
    SELECT application_id, count(*) OVER alike AS size, avg(hit::INT) OVER alike AS hit_rate,
        avg(refused::INT) OVER alike AS refusal_rate,
        count(agency_id) OVER agency AS agency_size,
        avg(hit::INT) FILTER (agency_id IS NOT NULL) OVER agency AS agency_hit_rate
    FROM (SELECT DISTINCT * FROM applications WHERE submitted_at IS NOT NULL)
    WINDOW alike AS (PARTITION BY purpose, channel, office ORDER BY submitted_at
            RANGE BETWEEN INTERVAL 1826 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
        agency AS (PARTITION BY agency_id ORDER BY submitted_at
            RANGE BETWEEN INTERVAL 1826 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT application_id, size, hit_rate, refusal_rate,
    CASE WHEN size >= 25 THEN {sql.STANDARD_TYPE} END AS profile_type, agency_size, agency_hit_rate
FROM records
"""
