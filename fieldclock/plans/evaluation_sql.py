"""DuckDB SQL reference query for the baseline error metrics."""

from fieldclock.plans.cleaning_sql import SPLIT_JOBS

EQUIPMENT_BASELINE_ERROR = f"""
WITH {SPLIT_JOBS}
SELECT equipment_name, business_equipment_id, count(*) AS n_jobs,
    min(work_time_mean) AS mean_hours, min(work_time_std) AS std_hours,
    sqrt(avg((work_time - work_time_mean) ^ 2)) AS baseline_rmse,
    count(*) FILTER (split_name = 'test') AS n_test,
    sqrt(avg((work_time - work_time_mean) ^ 2) FILTER (split_name = 'test')) AS test_rmse
FROM split_jobs GROUP BY ALL"""
