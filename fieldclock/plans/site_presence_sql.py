"""DuckDB reference queries for the GPS jobs."""

from fieldclock.plans.cleaning_sql import FINITE_JOBS

LOCATED_PINGS = """
located_pings AS (
    SELECT job_id, p.worker_id, ping_time,
        2 * 6371000 * asin(least(1, sqrt(abs(
            sin(radians(s.latitude - p.latitude) / 2) ^ 2
            + cos(radians(p.latitude)) * cos(radians(s.latitude))
                * sin(radians(s.longitude - p.longitude) / 2) ^ 2)))) AS distance_m,
        distance_m <= fence_radius_m AS is_inside
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM gps_pings) p
    JOIN jobs USING (job_id)
    JOIN well_sites s USING (site_id)
    WHERE ping_time IS NOT NULL AND isfinite(p.latitude) AND isfinite(p.longitude)
        AND isfinite(s.latitude) AND isfinite(s.longitude) AND isfinite(fence_radius_m))"""

GEOFENCE_WORK_CLOCK = f"""
WITH {FINITE_JOBS}, {LOCATED_PINGS},
moments AS (SELECT job_id, ping_time, bool_or(is_inside) AS is_inside FROM located_pings GROUP BY ALL),
neighbours AS (
    SELECT *, lead(is_inside) OVER in_order AS next_inside,
        epoch_us(lead(ping_time) OVER in_order) - epoch_us(ping_time) AS gap
    FROM moments WINDOW in_order AS (PARTITION BY job_id ORDER BY ping_time))
SELECT job_id, min(ping_time) AS clock_start, max(ping_time) AS last_inside, count(*) AS n_inside,
    count(*) FILTER (NOT next_inside) AS n_exits,
    sum(if(next_inside AND gap <= 15 * 6e7, gap, 0)) / 6e7 AS inside_minutes, work_time
FROM neighbours JOIN finite_jobs USING (job_id) WHERE is_inside GROUP BY ALL"""

WORK_INTERVAL_GPS_CHECK = f"""
WITH {LOCATED_PINGS}
SELECT job_id, worker_id, start_time, end_time,
    count(*) AS n_pings, count(*) FILTER (is_inside) AS n_inside, max(distance_m) AS max_distance_m
FROM (SELECT DISTINCT job_id, worker_id, start_time, end_time FROM time_log WHERE time_type = 'Work')
JOIN located_pings USING (job_id, worker_id)
WHERE start_time <= ping_time AND ping_time < end_time
GROUP BY ALL"""
