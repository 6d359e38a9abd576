"""DuckDB reference queries for the snapshot and change feed jobs."""

from fieldclock.plans.cleaning_sql import CLEANED_JOBS
from fieldclock.plans.records import CANDIDATE_PREDICTORS

FINITE_UPDATES = """
finite_updates AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(work_time) THEN work_time END AS work_time,
        CASE WHEN isfinite(volume) THEN volume END AS volume,
        CASE WHEN isfinite(amount) THEN amount END AS amount)
    FROM job_updates)"""

SNAPSHOT_AND_RELOAD = f"""
WITH {CLEANED_JOBS}
SELECT jobs.*,
    CASE c.equipment_name WHEN 'Slickline' THEN 'slickline' WHEN 'Production Water-Bbl' THEN 'water' END
        AS cohort_snapshot,
    total_time, work_time_mean
FROM jobs LEFT JOIN cleaned_jobs c USING (job_id)"""

MERGE_JOB_UPDATES = """
SELECT *, NULL::BIGINT AS last_update_id FROM jobs ANTI JOIN job_updates USING (job_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_type, updated_at), update_id AS last_update_id
FROM job_updates
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC, update_id DESC) = 1
    AND change_type <> 'delete'"""

_FIELD_COMPARISON = """
SELECT '{0}' AS column_name, count(*) AS n_jobs,
    count(a.{0}) AS n_at_creation, count(b.{0}) AS n_at_completion,
    count(b.{0}) FILTER (a.{0} IS NULL) AS n_filled_later,
    count(*) FILTER (a.{0} <> b.{0}) AS n_changed,
    count(*) FILTER (a.{0} = b.{0}) / nullif(n_at_completion, 0) AS known_share
FROM created a JOIN completed b USING (job_id)"""

FIELDS_KNOWN_AT_CREATION = f"""
WITH {FINITE_UPDATES},
created AS (
    FROM finite_updates WHERE change_type = 'create'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_at, update_id) = 1),
completed AS (
    FROM finite_updates WHERE change_type = 'edit' AND status = 'complete'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC, update_id DESC) = 1)
{" UNION ALL".join(map(_FIELD_COMPARISON.format, CANDIDATE_PREDICTORS))}"""
