"""DuckDB SQL reference queries for the cleaning jobs, and CTEs shared with other reference queries."""

FINITE_JOBS = """
finite_jobs AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(work_time) THEN work_time END AS work_time,
        CASE WHEN isfinite(volume) THEN volume END AS volume,
        CASE WHEN isfinite(amount) THEN amount END AS amount)
    FROM jobs)"""

RECORDED_JOBS = f"""{FINITE_JOBS},
derived_jobs AS (
    SELECT *,
        split_part(well_site, ' ', 1) AS well_site_loc1,
        CASE WHEN contains(well_site, ' ') THEN regexp_extract(well_site, '^[^ ]* ([^-]*)', 1) END
            AS well_site_loc2,
        month(created_date)::INT AS job_month,
        CASE WHEN business_region_id IN ('UTE', 'NBU 1', 'NBU 9', '*CC', 'BONAN')
            THEN business_region_id ELSE 'OTHER' END AS region
    FROM finite_jobs),
recorded_jobs AS (SELECT * FROM derived_jobs WHERE status = 'complete' AND work_time <> 0)"""

TRIMMED_JOBS = f"""{RECORDED_JOBS},
grouped_jobs AS (
    SELECT *,
        count(*) OVER equipment AS n_before,
        avg(work_time) OVER equipment AS mean_before,
        stddev_samp(work_time) OVER equipment AS std_before,
        min(work_time) OVER equipment = max(work_time) OVER equipment AS is_constant
    FROM recorded_jobs
    WHERE equipment_name IS NOT NULL AND business_equipment_id IS NOT NULL
    WINDOW equipment AS (PARTITION BY equipment_name, business_equipment_id)),
trimmed_jobs AS (
    SELECT *,
        avg(work_time) OVER equipment AS work_time_mean,
        stddev_samp(work_time) OVER equipment AS work_time_std
    FROM grouped_jobs
    WHERE n_before > 1 AND (is_constant OR round(abs(work_time - mean_before) / std_before, 10) <= 3)
    WINDOW equipment AS (PARTITION BY equipment_name, business_equipment_id))"""

EXPECTED_HOURS = f"""{TRIMMED_JOBS},
expectations AS (
    SELECT equipment_name, business_equipment_id, avg(work_time) AS expected_hours
    FROM trimmed_jobs GROUP BY ALL)"""

WORK_MINUTES = """
work_minutes AS (
    SELECT job_id,
        count(*) AS n_intervals,
        floor(coalesce(sum(epoch_us(end_time) - epoch_us(start_time)), 0) / 6e7)::BIGINT AS full_minutes,
        (full_minutes % 1440 + 1440) % 1440 AS total_time
    FROM time_log WHERE time_type = 'Work' AND job_id IS NOT NULL GROUP BY job_id)"""

_OUTPUT_COLUMNS = """job_id, business_equipment_id, volume, equipment_name, quantity, amount, work_time,
            business_region_id, well_site_loc1, well_site_loc2, total_time, job_month"""

CLEANED_JOBS = f"""{TRIMMED_JOBS}, {WORK_MINUTES},
cleaned_jobs AS (
    FROM (
        SELECT {_OUTPUT_COLUMNS}, work_time_std, work_time_mean, region
        FROM trimmed_jobs LEFT JOIN work_minutes USING (job_id)
        WHERE equipment_name IN ('Slickline', 'Production Water-Bbl'))
    WHERE COLUMNS(*) IS NOT NULL)"""

SPLIT_JOBS = f"""{CLEANED_JOBS},
split_jobs AS (
    SELECT *, CASE WHEN md5('42:' || job_id) < '4' THEN 'test' ELSE 'train' END AS split_name
    FROM cleaned_jobs)"""

LOGGED_JOBS = f"""{CLEANED_JOBS},
logged_survivors AS (
    SELECT * FROM derived_jobs JOIN work_minutes USING (job_id)
    WHERE status = 'complete' AND work_time IS DISTINCT FROM 0
        AND business_equipment_id IN (161, 226, 235, 239, 249, 250, 255)
    WINDOW equipment AS (PARTITION BY business_equipment_id)
    QUALIFY abs(total_time - avg(total_time) OVER equipment)
        <= 3 * stddev_samp(total_time) OVER equipment + 1e-10),
logged_jobs AS (
    SELECT *, total_time / 60 AS total_time_hrs, work_time - total_time_hrs AS delta
    FROM (
        SELECT {_OUTPUT_COLUMNS},
            stddev_samp(total_time) OVER (PARTITION BY business_equipment_id) AS total_time_std,
            avg(total_time) OVER (PARTITION BY business_equipment_id) AS total_time_mean
        FROM logged_survivors)
    WHERE COLUMNS(*) IS NOT NULL AND delta < 0.25)"""

CLEAN_RECORDED_TIME = f"WITH {CLEANED_JOBS} SELECT * FROM cleaned_jobs"

_POOLED_JOBS = f"""{RECORDED_JOBS}, {WORK_MINUTES},
pooled_jobs AS (
    SELECT *, stddev_samp(work_time) OVER same AS work_time_std, avg(work_time) OVER same AS work_time_mean
    FROM (
        FROM recorded_jobs SEMI JOIN chosen_types USING (equipment_name) WHERE business_equipment_id IS NOT NULL
        WINDOW equipment AS (PARTITION BY business_equipment_id)
        QUALIFY abs(work_time - avg(work_time) OVER equipment) <= 3 * stddev_samp(work_time) OVER equipment + 1e-10)
    LEFT JOIN work_minutes USING (job_id)
    WINDOW same AS (PARTITION BY business_equipment_id))"""

CLEAN_CHOSEN_COHORT = f"""
WITH chosen_types(equipment_name) AS (VALUES ('Slickline'), ('Production Water-Bbl')), {_POOLED_JOBS}
FROM (SELECT {_OUTPUT_COLUMNS}, work_time_std, work_time_mean, region FROM pooled_jobs)
WHERE COLUMNS(*) IS NOT NULL"""

CLEAN_CONTRACTED_WORK = f"""
WITH chosen_types(equipment_name) AS (VALUES ('Slickline'), ('Production Water-Bbl'), ('Swabbing')), {_POOLED_JOBS}
SELECT job_id, equipment_name, business_equipment_id, contractor_id, amount, work_time, business_region_id,
    total_time, job_month, work_time_std, work_time_mean, region
FROM pooled_jobs WHERE business_region_id IS NOT NULL AND contractor_id IS NOT NULL AND job_month IS NOT NULL"""

CLEAN_LOGGED_TIME = f"WITH {LOGGED_JOBS} SELECT * FROM logged_jobs"

CLEANING_FUNNEL = f"""
WITH {CLEANED_JOBS}
SELECT cohort.equipment_name,
    count(j.job_id) AS n_raw,
    count(*) FILTER (j.status = 'complete') AS n_complete,
    count(*) FILTER (j.status = 'complete' AND j.work_time IS DISTINCT FROM 0) AS n_nonzero,
    count(t.job_id) AS n_trimmed,
    count(t.job_id) FILTER (w.job_id IS NULL) AS n_no_work_log,
    count(t.job_id) FILTER (coalesce(j.well_site, '') NOT LIKE '% %') AS n_bad_site,
    count(c.job_id) AS n_final
FROM (VALUES ('Slickline'), ('Production Water-Bbl')) cohort(equipment_name)
LEFT JOIN finite_jobs j ON j.equipment_name = cohort.equipment_name
LEFT JOIN trimmed_jobs t ON t.job_id = j.job_id
LEFT JOIN work_minutes w ON w.job_id = j.job_id
LEFT JOIN cleaned_jobs c ON c.job_id = j.job_id
GROUP BY ALL"""

TRIMMED_EQUIPMENT_STATS = f"""
WITH {TRIMMED_JOBS}
SELECT equipment_name, business_equipment_id,
    min(n_before) AS n_before, min(mean_before) AS mean_before, min(std_before) AS std_before,
    count(*) AS n_jobs, avg(work_time) AS mean_hours, stddev_samp(work_time) AS std_hours
FROM trimmed_jobs GROUP BY ALL"""

OUTLIER_JOBS = f"""
WITH {TRIMMED_JOBS}
SELECT job_id, equipment_name, business_equipment_id, work_time,
    mean_before AS group_mean, std_before AS group_std,
    (work_time - mean_before) / std_before AS z_score, round(abs(z_score), 10) > 3 AS beyond_three
FROM grouped_jobs WHERE NOT is_constant AND round(abs(z_score), 10) > 2"""

REPEATED_OUTLIER_TRIM = f"""
WITH RECURSIVE {TRIMMED_JOBS},
passes AS (
    SELECT equipment_name, business_equipment_id, n_before, 0 AS n_rounds, list(work_time) AS hours
    FROM grouped_jobs WHERE n_before > 1 GROUP BY ALL
    UNION ALL
    SELECT equipment_name, business_equipment_id, n_before, n_rounds + 1, kept
    FROM (
        SELECT *, list_filter(hours, lambda x: abs(x - mean) <= 3 * std + 1e-11) AS kept
        FROM (SELECT *, list_avg(hours) AS mean, list_stddev_samp(hours) AS std FROM passes))
    WHERE len(kept) < len(hours))
SELECT * EXCLUDE (hours), len(hours) AS n_jobs, list_avg(hours) AS mean_hours,
    list_stddev_samp(hours) AS std_hours, list_min(hours) AS min_hours, list_max(hours) AS max_hours
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY equipment_name, business_equipment_id)"""
