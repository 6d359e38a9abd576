"""DuckDB reference query for the final result of the visits stream."""

from fieldclock.plans.site_presence_sql import LOCATED_PINGS

STREAM_GEOFENCE_VISITS = f"""
WITH {LOCATED_PINGS},
moments AS (
    SELECT *, coalesce(ping_time >= lag(ping_time) OVER in_order + INTERVAL 15 MINUTE, true) AS opens_visit
    FROM (SELECT DISTINCT job_id, worker_id, ping_time FROM located_pings WHERE is_inside)
    WHERE worker_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY job_id, worker_id ORDER BY ping_time))
SELECT job_id, worker_id, entered_at, max(ping_time) AS last_seen_at, count(*) AS n_pings
FROM (
    SELECT *, max(ping_time) FILTER (opens_visit) OVER in_order AS entered_at
    FROM moments WINDOW in_order AS (PARTITION BY job_id, worker_id ORDER BY ping_time))
GROUP BY ALL"""
