"""DuckDB SQL equivalent of the baseline holdout predictions job."""

from fieldclock.plans.cleaning_sql import SPLIT_JOBS

BASELINE_HOLDOUT_PREDICTIONS = f"""
WITH {SPLIT_JOBS}
SELECT job_id, equipment_name, work_time,
    coalesce(avg(label) OVER equipment, avg(label) OVER (PARTITION BY equipment_name)) AS predicted_hours,
    work_time - predicted_hours AS residual, count(label) OVER equipment AS n_basis
FROM (SELECT *, if(split_name = 'train', work_time, NULL) AS label FROM split_jobs)
WINDOW equipment AS (PARTITION BY equipment_name, business_equipment_id)
QUALIFY split_name = 'test'"""
