"""DuckDB SQL equivalents of the profiling jobs."""

from pyspark.sql.types import NumericType, StringType, StructField

from fieldclock.plans.cleaning_sql import FINITE_JOBS
from fieldclock.sources import schemas


def _column_profile_sql(field: StructField) -> str:
    name = field.name
    n_zero_expr = "NULL::BIGINT"
    n_empty_expr = "NULL::BIGINT"
    numeric_expr = "NULL"
    if isinstance(field.dataType, NumericType):
        n_zero_expr = f"count(*) FILTER ({name} = 0)"
        numeric_expr = name
    if isinstance(field.dataType, StringType):
        n_empty_expr = f"count(*) FILTER ({name} = '')"
    return f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
    count(DISTINCT {name}) AS n_distinct, n_distinct = n_rows AS is_unique, {n_zero_expr} AS n_zero,
    {n_empty_expr} AS n_empty, min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value
FROM finite_jobs"""


PROFILE_JOB_COLUMNS = f"WITH {FINITE_JOBS}" + " UNION ALL".join(
    map(_column_profile_sql, schemas.JOBS)
)

CHECK_JOB_KEYS = """
SELECT job_id, 'repeated_job_no' AS problem, job_no FROM jobs
QUALIFY count(job_no) OVER (PARTITION BY job_no) > 1
UNION ALL
SELECT job_id, 'unknown_site', job_no FROM jobs ANTI JOIN well_sites USING (site_id)
WHERE site_id IS NOT NULL
UNION ALL
SELECT job_id, 'unknown_contractor', job_no FROM jobs ANTI JOIN contractors USING (contractor_id)
WHERE contractor_id IS NOT NULL
UNION ALL
SELECT job_id, 'region_differs', job_no FROM jobs JOIN well_sites USING (site_id)
WHERE jobs.business_region_id <> well_sites.business_region_id
UNION ALL
SELECT job_id, 'no_log', job_no FROM jobs ANTI JOIN time_log USING (job_id) WHERE status = 'complete'"""

CATEGORY_FREQUENCIES = """
WITH counts AS (
    SELECT column_name, category, count(*) AS n_jobs
    FROM (
        SELECT equipment_name, business_equipment_id::VARCHAR AS business_equipment_id, status,
            quantity::VARCHAR AS quantity, business_region_id
        FROM jobs)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        equipment_name, business_equipment_id, status, quantity, business_region_id))
    GROUP BY ALL)
SELECT *, n_jobs / (SELECT count(*) FROM jobs) AS job_share, (row_number() OVER ranking)::INT AS rank_no,
    sum(n_jobs) OVER ranking / (SELECT count(*) FROM jobs) AS running_share
FROM counts WINDOW ranking AS (PARTITION BY column_name ORDER BY n_jobs DESC, category NULLS LAST)"""

BUCKET_TOP_REGIONS = """
WITH kept AS (
    SELECT business_region_id,
        (row_number() OVER (ORDER BY count(*) DESC, business_region_id))::INT AS region_rank
    FROM jobs WHERE business_region_id IS NOT NULL GROUP BY 1 QUALIFY region_rank <= 5)
SELECT job_id, business_region_id, if(region_rank IS NULL, 'OTHER', business_region_id) AS region,
    region_rank, count(*) OVER (PARTITION BY region_rank) / count(*) OVER () AS bucket_share
FROM jobs LEFT JOIN kept USING (business_region_id)"""
