"""DuckDB reference queries for the reconciliation jobs."""

from fieldclock.plans.cleaning_sql import FINITE_JOBS, RECORDED_JOBS, WORK_MINUTES
from fieldclock.plans.site_presence_sql import GEOFENCE_WORK_CLOCK
from fieldclock.plans.time_log_sql import NET_WORK_MINUTES

_DELTAS = f"""{RECORDED_JOBS}, {WORK_MINUTES},
deltas AS (
    SELECT *, work_time - total_time / 60 AS delta,
        EXISTS (FROM time_log t WHERE t.job_id = j.job_id AND end_time IS NULL) AS is_open
    FROM recorded_jobs j LEFT JOIN work_minutes USING (job_id))"""

DURATION_DELTAS = f"""
WITH {_DELTAS}
SELECT job_id, work_time, total_time, total_time / 60 AS total_time_hrs, delta,
    delta < 0.25 AS is_reconciled, abs(delta) < 0.25 AS is_close
FROM deltas"""

JOBS_WITHOUT_OPEN_INTERVALS = f"""
WITH {FINITE_JOBS}
SELECT job_id, status, equipment_name, business_equipment_id, work_time, created_date,
    (SELECT count(*) FROM time_log t WHERE t.job_id = j.job_id) AS n_log_rows
FROM finite_jobs j
WHERE NOT EXISTS (FROM time_log t WHERE t.job_id = j.job_id AND end_time IS NULL)"""

RECONCILIATION_SUMMARY = f"""
WITH {_DELTAS}
SELECT count(*) AS n_jobs, count(*) FILTER (is_open) AS n_open, n_jobs - n_open AS n_closed,
    count(*) FILTER (NOT is_open AND delta > 0.25) AS n_over,
    count(*) FILTER (NOT is_open AND delta < -0.25) AS n_under,
    n_over / nullif(n_closed, 0) AS over_share
FROM deltas
WHERE delta IS NOT NULL AND business_equipment_id IN (161, 226, 235, 239, 249, 250, 255)"""

RECONCILIATION_BY_MONTH = f"""
WITH {_DELTAS}
SELECT date_trunc('month', created_date)::DATE AS month_start, count(*) AS n_jobs,
    count(*) - count(delta) AS n_unlogged,
    count(delta) FILTER (is_open) AS n_open, count(delta) FILTER (NOT is_open) AS n_closed,
    count(*) FILTER (NOT is_open AND delta > 0.25) AS n_over, n_over / nullif(n_closed, 0) AS over_share,
    avg(abs(delta)) FILTER (NOT is_open) AS mean_abs_delta
FROM deltas WHERE created_date IS NOT NULL GROUP BY 1"""

MISMATCH_CAUSES = f"""
WITH {_DELTAS},
work AS (
    SELECT job_id, start_time, end_time, count(*) AS n_copies
    FROM time_log JOIN deltas USING (job_id) WHERE time_type = 'Work' AND abs(delta) > 0.25 GROUP BY ALL),
overlapping AS (
    SELECT job_id FROM work a JOIN work b USING (job_id)
    WHERE (a.start_time <> b.start_time OR a.end_time <> b.end_time)
        AND a.start_time < a.end_time AND b.start_time < b.end_time
        AND a.start_time < b.end_time AND b.start_time < a.end_time)
SELECT job_id, delta,
    bool_or(start_time IS NULL OR end_time IS NULL) AS has_missing_bound,
    count(*) FILTER (end_time < start_time) > 0 AS has_negative,
    count(end_time - start_time) FILTER (n_copies > 1) > 0 AS has_repeat,
    job_id IN (FROM overlapping) AS has_overlap,
    full_minutes NOT BETWEEN 0 AND 1439 AS wraps_day
FROM deltas JOIN work USING (job_id) GROUP BY job_id, delta, full_minutes"""

COMPARE_DURATION_SOURCES = f"""
WITH {RECORDED_JOBS}, {WORK_MINUTES},
measures AS (
    SELECT job_id, 'total_time' AS measure, total_time::DOUBLE AS minutes FROM work_minutes
    UNION ALL SELECT job_id, 'full_minutes', full_minutes FROM work_minutes
    UNION ALL SELECT job_id, 'net_minutes', net_minutes FROM ({NET_WORK_MINUTES})
    UNION ALL SELECT job_id, 'inside_minutes', inside_minutes FROM ({GEOFENCE_WORK_CLOCK}))
SELECT equipment_name, measure, count(*) AS n_jobs,
    avg(work_time - minutes / 60) AS mean_delta, avg(abs(work_time - minutes / 60)) AS mean_abs_delta,
    count(*) FILTER (abs(work_time * 60 - minutes) < 15) / count(*) AS close_share
FROM recorded_jobs JOIN measures USING (job_id) GROUP BY ALL"""
