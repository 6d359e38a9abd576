"""DuckDB SQL equivalents of the feature engineering jobs."""

from fieldclock.plans.cleaning_sql import SPLIT_JOBS

# Requires the cleaned_jobs CTE.
INDICATORS = """
job_levels AS (
    SELECT job_id, equipment_name, 1 AS column_no, business_equipment_id AS number,
        'business_equipment_id_' || business_equipment_id AS feature_name
    FROM trimmed_jobs
    UNION ALL
    SELECT job_id, equipment_name, 2, 0, 'region_' || region
    FROM trimmed_jobs WHERE equipment_name = 'Slickline'
    UNION ALL
    SELECT job_id, equipment_name, 3, job_month, 'job_month_' || job_month
    FROM trimmed_jobs WHERE equipment_name = 'Slickline' AND job_month IS NOT NULL),
levels AS (
    SELECT equipment_name, feature_name,
        row_number() OVER (PARTITION BY equipment_name ORDER BY column_no, number, feature_name) AS feature_no
    FROM (SELECT DISTINCT * EXCLUDE (job_id) FROM job_levels)),
indicators AS (
    SELECT job_id, equipment_name, feature_name, feature_no::INT AS feature_no,
        (column_no IS NOT NULL)::INT AS is_set
    FROM cleaned_jobs JOIN levels USING (equipment_name)
    LEFT JOIN job_levels USING (job_id, equipment_name, feature_name))"""

ONE_HOT_INDICATORS = f"WITH {SPLIT_JOBS}, {INDICATORS} SELECT * FROM indicators"

STANDARDIZED_FEATURES = f"""
WITH {SPLIT_JOBS}, {INDICATORS},
features AS (
    SELECT job_id, feature_name, is_set::DOUBLE AS raw_value FROM indicators
    UNION ALL
    SELECT job_id, 'amount', amount FROM cleaned_jobs WHERE equipment_name = 'Slickline'
    UNION ALL
    SELECT job_id, 'volume', volume FROM cleaned_jobs WHERE equipment_name <> 'Slickline'),
scaling AS (
    SELECT equipment_name, feature_name, avg(raw_value) AS mean,
        if(min(raw_value) = max(raw_value), 1, stddev_pop(raw_value)) AS scale
    FROM split_jobs JOIN features USING (job_id) WHERE split_name = 'train' GROUP BY ALL)
SELECT job_id, equipment_name, split_name, feature_name, raw_value,
    (raw_value - mean) / scale AS scaled_value, work_time
FROM split_jobs JOIN features USING (job_id) LEFT JOIN scaling USING (equipment_name, feature_name)"""

ENCODE_SITE_VOCABULARY = f"""
WITH {SPLIT_JOBS},
categories AS (
    SELECT job_id, equipment_name, split_name, column_name, category
    FROM split_jobs
    UNPIVOT (category FOR column_name IN (business_region_id, well_site_loc1, well_site_loc2))),
vocabulary AS (
    SELECT *, row_number() OVER (PARTITION BY equipment_name, column_name ORDER BY category) - 1 AS level_no
    FROM (SELECT DISTINCT equipment_name, column_name, category FROM categories WHERE split_name = 'train')),
sizes AS (SELECT equipment_name, column_name, count(*) AS size FROM vocabulary GROUP BY ALL)
SELECT categories.*, level_no, coalesce(size, 0) AS n_levels
FROM categories
LEFT JOIN vocabulary USING (equipment_name, column_name, category)
LEFT JOIN sizes USING (equipment_name, column_name)"""

ASSIGN_HOLDOUT_AND_FOLDS = """
SELECT job_id, if(digest < '4', 'test', 'train') AS split_name,
    if(digest < '33333333', 'test', 'train') AS logged_split_name,
    if(digest < '4', NULL, draw % 5)::INT AS fold_no, if(digest < '4', NULL, draw % 3)::INT AS search_fold_no
FROM (
    SELECT job_id, md5('42:' || job_id) AS digest, ('0x' || md5('fold:' || job_id)[:8])::BIGINT AS draw
    FROM jobs)"""
