"""DuckDB reference queries for the final results of the alert streams."""

from fieldclock.plans.cleaning_sql import EXPECTED_HOURS
from fieldclock.plans.site_presence_sql import LOCATED_PINGS

_LIMITS = f"""{EXPECTED_HOURS},
limits AS (
    SELECT job_id, complete_date, expected_hours, unnest(['yellow', 'red']) AS alert_level,
        unnest([1.25, 1.5]) * expected_hours * 3600 AS allowed_seconds
    FROM jobs JOIN expectations USING (equipment_name, business_equipment_id) WHERE expected_hours > 0)"""

STREAM_OVERRUN_ALERTS = f"""
WITH {_LIMITS}, {LOCATED_PINGS}
SELECT job_id, alert_level, clock_start, min(ping_time) AS alert_time, expected_hours
FROM (SELECT *, min(ping_time) OVER (PARTITION BY job_id) AS clock_start FROM located_pings WHERE is_inside)
JOIN limits USING (job_id)
WHERE (epoch_us(ping_time) - epoch_us(clock_start)) / 1e6 > allowed_seconds
GROUP BY ALL"""

STREAM_SILENT_JOB_ALERTS = f"""
WITH {_LIMITS},
releases AS (SELECT job_id, complete_date + INTERVAL 60 DAY AS released_at FROM jobs),
log_in_time AS (FROM time_log t ANTI JOIN releases r ON r.job_id = t.job_id AND received_at > released_at),
pings_in_time AS (FROM gps_pings p ANTI JOIN releases r ON r.job_id = p.job_id AND received_at > released_at),
running AS (
    SELECT job_id, min(start_time) FILTER (time_type = 'Work') AS clock_start,
        max(greatest(start_time, end_time)) AS last_logged
    FROM (SELECT *, coalesce(time_type = 'Work' AND end_time IS NULL, false) AS is_open_work FROM log_in_time)
    GROUP BY job_id
    HAVING first(is_open_work ORDER BY start_time DESC, is_open_work) FILTER (start_time IS NOT NULL)),
heard AS (
    SELECT *, greatest(last_logged, (SELECT max(ping_time) FROM pings_in_time p WHERE p.job_id = r.job_id))
        AS last_heard_at
    FROM running r)
SELECT job_id, alert_level, clock_start,
    greatest(clock_start + to_seconds(ceil(allowed_seconds)), last_heard_at + INTERVAL 15 MINUTE)
        AS alert_time,
    expected_hours, last_heard_at
FROM heard JOIN limits USING (job_id)
WHERE (complete_date IS NULL OR complete_date > alert_time)
    AND alert_time <= greatest(
        (SELECT max(received_at) FROM time_log), (SELECT max(received_at) FROM gps_pings))"""
