"""DuckDB reference queries for the final output of ``coppice.streaming.arrivals``."""

from coppice import sql_parts as sql
from coppice.plans.case_data_sql import PARSED_MESSAGES

STREAMED_ASSIGNMENTS = f"""
WITH {sql.assigned_ctes("arrivals")}
SELECT application_id, submitted_at, profile_id, profile_type FROM assigned
"""

ASSIGNMENTS_ON_RECEIPT = f"""
WITH {sql.deduplicated_cte("arrivals")}, {sql.matching_ctes()}
SELECT application_id, received_at, created_at AS set_created_at, profile_id,
    coalesce(profile_type, 'inbetween') AS profile_type
FROM (SELECT *, (SELECT max(created_at) FROM published_profiles WHERE created_at <= received_at)
          AS created_at FROM incoming)
LEFT JOIN winners USING (full_path, created_at)
"""

DAILY_TYPE_COUNTS = f"""
WITH {sql.assigned_ctes("arrivals")}
SELECT submitted_at::DATE AS submit_date, profile_type,
    count(*) FILTER (received_at <= submitted_at + INTERVAL 168 HOUR) AS on_time,
    count(*) FILTER (received_at > submitted_at + INTERVAL 168 HOUR) AS late
FROM assigned GROUP BY ALL
"""

APPLICATION_STATUS = f"""
WITH {sql.assigned_ctes("arrivals")}, {sql.LATEST_DECISIONS}
SELECT application_id, profile_type,
    if(decision_id IS NULL, 'open', coalesce(outcome, 'unknown')) AS status,
    (SELECT count(*) FROM decisions d WHERE d.application_id = a.application_id) AS decision_count,
    decision_id, decided_at
FROM assigned a LEFT JOIN latest USING (application_id)
"""

INTAKE_ASSIGNMENTS = f"""
WITH {PARSED_MESSAGES}, newest AS (
    SELECT *, count(*) OVER (PARTITION BY application_id) AS message_count
    FROM messages WHERE problem IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY application_id ORDER BY received_at DESC, message_id DESC)
), {sql.assigned_ctes("newest")}
SELECT application_id, message_id, message_count AS messages, profile_id, profile_type FROM assigned
"""
