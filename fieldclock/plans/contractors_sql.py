"""DuckDB SQL reference queries for the contractor ratings."""

from fieldclock.plans.cleaning_sql import TRIMMED_JOBS

CONTRACTOR_BENCHMARK = f"""
WITH {TRIMMED_JOBS},
rated AS (
    SELECT equipment_name, contractor_id, contractor_name, count(*) AS n_jobs, avg(work_time) AS mean_hours,
        min(type_mean) AS type_mean_hours, sum(work_time) / nullif(sum(work_time_mean), 0) AS hours_index
    FROM (SELECT *, avg(work_time) OVER (PARTITION BY equipment_name) AS type_mean FROM trimmed_jobs)
    LEFT JOIN contractors USING (contractor_id)
    WHERE contractor_id IS NOT NULL GROUP BY ALL)
SELECT *, (row_number() OVER ranking)::INT AS rank_no FROM rated
WINDOW ranking AS (PARTITION BY equipment_name ORDER BY round(hours_index, 9) NULLS LAST, contractor_id)"""

RECOMMEND_CONTRACTORS = f"""
WITH {TRIMMED_JOBS},
candidates AS (
    SELECT equipment_name, business_region_id, contractor_id, contractor_name, count(*) AS n_jobs,
        sum(work_time) / sum(work_time_mean) AS hours_index
    FROM trimmed_jobs JOIN contractors USING (contractor_id)
    WHERE business_region_id IS NOT NULL
    GROUP BY ALL HAVING n_jobs >= 5 AND sum(work_time_mean) > 0)
SELECT equipment_name, business_region_id, (row_number() OVER ranking)::INT AS rank_no, contractor_id,
    contractor_name, n_jobs, hours_index
FROM candidates
WINDOW ranking AS (
    PARTITION BY equipment_name, business_region_id
    ORDER BY round(hours_index, 9), n_jobs DESC, contractor_id)
QUALIFY rank_no <= 3"""

SLOW_CONTRACTOR_TRENDS = f"""
WITH {TRIMMED_JOBS},
slow_months AS (
    SELECT equipment_name, contractor_id, date_trunc('month', created_date)::DATE AS month_start,
        count(*) AS n, sum((work_time - work_time_mean) / work_time_std) AS scores
    FROM trimmed_jobs
    WHERE work_time_std > 1e-12 AND contractor_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY ALL HAVING scores / sqrt(n) > 2),
openings AS (
    SELECT *, date_diff('month', lag(month_start) OVER in_order, month_start) IS DISTINCT FROM 1 AS opens_run
    FROM slow_months WINDOW in_order AS (PARTITION BY equipment_name, contractor_id ORDER BY month_start)),
runs AS (
    SELECT *, max(month_start) FILTER (opens_run) OVER in_order AS first_month
    FROM openings WINDOW in_order AS (PARTITION BY equipment_name, contractor_id ORDER BY month_start))
SELECT equipment_name, contractor_id, first_month, count(*)::INT AS n_months, sum(n)::BIGINT AS n_jobs,
    sum(scores) / sum(n) AS mean_score
FROM runs GROUP BY ALL"""
