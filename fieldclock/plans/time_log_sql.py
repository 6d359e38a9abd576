"""DuckDB reference queries for the time log jobs that produce exact results."""

from fieldclock.plans.cleaning_sql import WORK_MINUTES

JOB_WORK_MINUTES = f"WITH {WORK_MINUTES} SELECT * FROM work_minutes"

NET_WORK_MINUTES = """
WITH intervals AS (
    FROM time_log WHERE time_type = 'Work' AND job_id IS NOT NULL AND end_time > start_time),
steps AS (
    SELECT job_id, moment, sum(step) AS step
    FROM (
        SELECT job_id, start_time AS moment, 1 AS step FROM intervals
        UNION ALL
        SELECT job_id, end_time, -1 FROM intervals)
    GROUP BY ALL),
sweep AS (
    SELECT job_id, moment, sum(step) OVER in_order AS n_running,
        epoch_us(lead(moment) OVER in_order) - epoch_us(moment) AS micros
    FROM steps WINDOW in_order AS (PARTITION BY job_id ORDER BY moment))
SELECT job_id, count(*) FILTER (n_running = 0) AS n_stretches,
    sum(micros) FILTER (n_running > 0) / 6e7 AS net_minutes, sum(micros * n_running) / 6e7 AS gross_minutes,
    min(moment) AS first_start, max(moment) AS last_end
FROM sweep GROUP BY job_id"""

MINUTES_BY_TIME_TYPE = """
WITH intervals AS (
    SELECT DISTINCT job_id, time_type, worker_id, start_time, end_time,
        (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS minutes
    FROM time_log WHERE job_id IS NOT NULL AND end_time >= start_time)
SELECT job_id,
    sum(if(time_type = 'Work', minutes, 0)) AS work_minutes,
    sum(if(time_type = 'En Route', minutes, 0)) AS en_route_minutes,
    sum(if(time_type = 'Haul', minutes, 0)) AS haul_minutes,
    sum(if(time_type = 'Waiting', minutes, 0)) AS waiting_minutes,
    sum(if(time_type IN ('Work', 'En Route', 'Haul', 'Waiting'), 0, minutes)) AS other_minutes,
    work_minutes / nullif(sum(minutes), 0) AS work_share
FROM intervals GROUP BY job_id"""

AUDIT_TIME_LOG = """
WITH judged AS (
    SELECT job_id, [
        job_id IS NULL,
        job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs),
        coalesce(time_type, '') NOT IN ('Work', 'En Route', 'Haul', 'Waiting'),
        start_time IS NULL,
        end_time IS NULL,
        end_time < start_time,
        end_time >= start_time + INTERVAL 24 HOUR,
        row_number() OVER (
            PARTITION BY job_id, time_type, start_time, end_time, worker_id,
                if(isfinite(latitude), latitude, NULL), if(isfinite(longitude), longitude, NULL)) > 1
        ] AS fails
    FROM time_log),
failures AS (SELECT job_id, unnest(fails) AS failed, generate_subscripts(fails, 1) AS check_no FROM judged)
SELECT check_name, count(*) FILTER (failed) AS n_rows, count(DISTINCT job_id) FILTER (failed) AS n_jobs,
    n_rows / nullif((SELECT count(*) FROM time_log), 0) AS row_share
FROM (
    VALUES (1, 'no_job_id'), (2, 'unknown_job'), (3, 'unknown_type'), (4, 'no_start'), (5, 'no_end'),
        (6, 'negative'), (7, 'day_or_longer'), (8, 'resent')) checks(check_no, check_name)
LEFT JOIN failures USING (check_no)
GROUP BY check_name"""

CLOSE_OPEN_TIMERS = """
WITH timers AS (
    SELECT DISTINCT job_id, worker_id, start_time, start_time + INTERVAL 24 HOUR AS latest FROM time_log
    WHERE time_type = 'Work' AND job_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NULL),
ends AS (
    SELECT t.job_id, t.worker_id, t.start_time,
        max(l.end_time) FILTER (l.time_type = 'Work' AND l.start_time = t.start_time AND l.end_time >= t.start_time)
            AS closed_copy,
        min(l.start_time) FILTER (l.start_time > t.start_time AND l.start_time <= latest) AS next_activity,
        min(complete_date) FILTER (complete_date > t.start_time AND complete_date <= latest) AS ticket_closed
    FROM timers t
    JOIN time_log l ON l.job_id = t.job_id AND l.worker_id IS NOT DISTINCT FROM t.worker_id
    LEFT JOIN jobs j ON j.job_id = t.job_id
    GROUP BY ALL)
SELECT job_id, worker_id, start_time, coalesce(closed_copy, next_activity, ticket_closed) AS end_time,
    CASE end_time WHEN closed_copy THEN 'closed_copy' WHEN next_activity THEN 'next_activity'
        WHEN ticket_closed THEN 'ticket_closed' ELSE 'none' END AS end_source,
    CASE WHEN end_source IN ('closed_copy', 'none') THEN 0
        ELSE (epoch_us(end_time) - epoch_us(start_time)) / 6e7 END AS recovered_minutes
FROM ends"""
