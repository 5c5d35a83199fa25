"""DuckDB SQL equivalents of the checks in ``coppice.plans.feeds``."""

INVALID_DECISIONS = """
SELECT decision_id, fault, application_id FROM (
    SELECT *, unnest([
        CASE WHEN submitted_at IS NULL THEN 'unknown_application' END,
        CASE WHEN coalesce(outcome, '') NOT IN ('approved', 'refused', 'withdrawn')
            THEN 'unknown_outcome' END,
        CASE WHEN decided_at < submitted_at THEN 'before_submission' END,
        CASE WHEN recorded_at < decided_at THEN 'recorded_early' END
    ]) AS fault
    FROM decisions
    LEFT JOIN (SELECT DISTINCT application_id, submitted_at FROM arrivals) USING (application_id)
)
WHERE fault IS NOT NULL
"""

DELIVERIES_PER_SOURCE = """
WITH numbered AS (
    SELECT *, applicant_id IS NULL OR occurred_at IS NULL AS is_unusable,
        1 = row_number() OVER (
            PARTITION BY source, applicant_id, occurred_at, if(is_unusable, hit_id, NULL)
            ORDER BY reported_at) AS is_first
    FROM hit_reports
)
SELECT source, date_trunc('month', reported_at)::DATE AS month_start, count(*) AS deliveries,
    count(DISTINCT hit_id) AS reports, count(*) FILTER (is_first) AS incidents,
    count(*) FILTER (is_first AND is_unusable) AS unusable,
    avg(epoch_us(reported_at) - epoch_us(occurred_at)) FILTER (is_first) / 86400e6
        AS mean_delay_days,
    label IS NOT NULL AS is_listed
FROM numbered LEFT JOIN hit_sources USING (source) GROUP BY ALL
"""
