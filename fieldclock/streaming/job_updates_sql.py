"""DuckDB reference queries for the final results of the job update streams."""

from fieldclock.plans.cleaning_sql import EXPECTED_HOURS
from fieldclock.plans.records_sql import FINITE_UPDATES, MERGE_JOB_UPDATES

STREAM_EQUIPMENT_AVERAGES = f"""
SELECT equipment_name, business_equipment_id,
    count(*) AS n_jobs, avg(work_time) AS mean_hours, stddev_samp(work_time) AS std_hours
FROM ({MERGE_JOB_UPDATES})
WHERE status = 'complete' AND work_time <> 0 AND isfinite(work_time)
    AND equipment_name IS NOT NULL AND business_equipment_id IS NOT NULL
GROUP BY ALL"""

STREAM_PREDICTION_ERROR = f"""
WITH {EXPECTED_HOURS}, {FINITE_UPDATES},
created AS (
    SELECT job_id, equipment_name, business_equipment_id FROM finite_updates WHERE change_type = 'create'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_at, update_id) = 1),
completed AS (
    SELECT job_id, work_time, updated_at::DATE AS completion_day
    FROM finite_updates WHERE change_type = 'edit' AND status = 'complete' AND work_time <> 0
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_at, update_id) = 1)
SELECT equipment_name, completion_day, count(*) AS n_jobs, avg(expected_hours) AS mean_expected,
    avg(work_time) AS mean_actual, sqrt(avg((work_time - expected_hours) ^ 2)) AS rmse
FROM created JOIN completed USING (job_id) JOIN expectations USING (equipment_name, business_equipment_id)
GROUP BY ALL"""
