"""DuckDB SQL equivalents of the exploratory analysis jobs."""

from fieldclock.plans.cleaning_sql import (
    CLEANED_JOBS,
    LOGGED_JOBS,
    RECORDED_JOBS,
    WORK_MINUTES,
)
from fieldclock.plans.features_sql import INDICATORS

_HISTOGRAM = """
ranges AS (
    SELECT {key}, min(work_time) AS low, max(work_time) - min(work_time) AS span,
        min(work_time::TEXT::DECIMAL(32, 18)) AS exact_low,
        max(work_time::TEXT::DECIMAL(32, 18)) - exact_low AS exact_span,
        unnest(range(1, 51))::INT AS bin_no
    FROM {rows} WHERE {key} IS NOT NULL GROUP BY {key})
SELECT {key}, bin_no,
    if(span = 0, low - 0.5 + (bin_no - 1) / 50, low + span * (bin_no - 1) / 50) AS bin_low,
    if(span = 0, low - 0.5 + bin_no / 50, low + span * bin_no / 50) AS bin_high,
    count(*) FILTER (CASE
        WHEN span = 0 THEN bin_no = 26
        ELSE (work_time::TEXT::DECIMAL(32, 18) - exact_low) * 50 >= exact_span * (bin_no - 1)
            AND ((work_time::TEXT::DECIMAL(32, 18) - exact_low) * 50 < exact_span * bin_no OR bin_no = 50)
        END) AS n_jobs
FROM ranges JOIN {rows} USING ({key}) GROUP BY ALL"""

_PEARSON = "if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL)"

# Subtract the minimum ID to avoid floating-point precision loss on large IDs. Correlation is shift-invariant.
_SHIFTED_ID = "(job_id::HUGEINT - min(job_id) OVER ())::DOUBLE AS job_id"

_SLICKLINE_VARIABLES = f"""{INDICATORS},
slickline_variables AS (
    UNPIVOT (
        SELECT job_id AS row_id, {_SHIFTED_ID}, COLUMNS([
            'business_equipment_id', 'volume', 'quantity', 'amount', 'work_time', 'total_time',
            'job_month', 'work_time_std', 'work_time_mean'])::DOUBLE
        FROM cleaned_jobs WHERE equipment_name = 'Slickline')
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE x),
slickline AS (
    FROM slickline_variables
    UNION ALL
    SELECT job_id, feature_name, is_set FROM indicators WHERE equipment_name = 'Slickline')"""

DURATION_ROLLUP = f"""
WITH {CLEANED_JOBS}
SELECT equipment_name, business_equipment_id, grouping(business_equipment_id) = 1 AS is_subtotal,
    count(*) AS n_jobs, avg(work_time) AS mean_hours, stddev_samp(work_time) AS std_hours
FROM cleaned_jobs GROUP BY equipment_name, ROLLUP (business_equipment_id)"""

WORK_TIME_HISTOGRAM = f"WITH {CLEANED_JOBS}," + _HISTOGRAM.format(
    key="equipment_name", rows="cleaned_jobs"
)

EQUIPMENT_HISTOGRAMS = f"WITH {RECORDED_JOBS}," + _HISTOGRAM.format(
    key="business_equipment_id", rows="recorded_jobs"
)

CORRELATION_MATRIX = f"""
WITH {CLEANED_JOBS}, {_SLICKLINE_VARIABLES}
SELECT a.column_name AS column_a, b.column_name AS column_b, {_PEARSON} AS correlation
FROM slickline a JOIN slickline b USING (row_id) GROUP BY ALL"""

RANK_CORRELATIONS = f"""
WITH {LOGGED_JOBS}, {_SLICKLINE_VARIABLES},
logged_variables AS (
    UNPIVOT (
        SELECT job_id AS row_id, {_SHIFTED_ID},
            COLUMNS(* EXCLUDE (job_id, equipment_name, business_region_id, well_site_loc1, well_site_loc2))::DOUBLE
        FROM logged_jobs)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE x),
variables AS (
    SELECT 'slickline' AS data_set, * FROM slickline
    UNION ALL
    SELECT 'logged', * FROM logged_variables
    UNION ALL
    SELECT 'logged', job_id, 'business_equipment_id_' || level, (business_equipment_id = level)::INT
    FROM (SELECT *, unnest(list(DISTINCT business_equipment_id) OVER ()) AS level FROM logged_jobs)),
correlations AS (
    SELECT data_set, a.column_name, {_PEARSON} AS correlation
    FROM variables a JOIN variables b USING (data_set, row_id) WHERE b.column_name = 'work_time' GROUP BY ALL)
SELECT *, (row_number() OVER ranking)::INT AS rank_no FROM correlations
WINDOW ranking AS (PARTITION BY data_set ORDER BY round(correlation, 9) DESC NULLS LAST, column_name)"""

RAW_JOB_CORRELATIONS = f"""
WITH {RECORDED_JOBS}, {WORK_MINUTES},
variables AS (
    SELECT job_id, equipment_name, column_name, x
    FROM (
        SELECT * REPLACE (full_minutes::DOUBLE AS full_minutes)
        FROM recorded_jobs LEFT JOIN work_minutes USING (job_id))
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (amount, full_minutes, volume, work_time)))
SELECT a.equipment_name, a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_jobs,
    if(count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1, corr(a.x, b.x), NULL) AS correlation
FROM variables a JOIN variables b USING (job_id) WHERE a.column_name < b.column_name GROUP BY ALL"""

SITE_LOCATION_STATS = f"""
WITH {RECORDED_JOBS},
located AS (
    SELECT *, count(business_region_id) OVER same_region AS n_in_region
    FROM recorded_jobs WHERE well_site LIKE '% %'
    WINDOW same_region AS (PARTITION BY well_site_loc1, well_site_loc2, business_region_id))
SELECT well_site_loc1, well_site_loc2, count(*) AS n_jobs, avg(work_time) AS mean_hours,
    count(DISTINCT business_region_id) AS n_regions,
    first(business_region_id ORDER BY n_in_region DESC, business_region_id) AS main_region,
    nullif(max(n_in_region), 0) / count(*) AS main_share
FROM located GROUP BY ALL"""

SEASONAL_WORK_TIME = f"""
WITH {CLEANED_JOBS}
SELECT equipment_name, region, job_month, count(*) AS n_jobs, avg(work_time) AS mean_hours,
    stddev_samp(work_time) AS std_hours, median(work_time) AS median_hours,
    sum(work_time) / nullif(sum(work_time_mean), 0) AS season_index
FROM cleaned_jobs GROUP BY ALL"""

AMOUNT_DECILES = f"""
WITH {CLEANED_JOBS}
SELECT decile, count(*) AS n_jobs, min(amount) AS min_amount, max(amount) AS max_amount,
    avg(work_time) AS mean_hours, stddev_samp(work_time) AS std_hours,
    sum(work_time) / nullif(sum(work_time_mean), 0) AS hours_index
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS decile
    FROM cleaned_jobs WHERE equipment_name = 'Slickline')
GROUP BY decile"""

WATER_VOLUME_EFFECT = f"""
WITH {CLEANED_JOBS},
water AS (
    SELECT c.*, min(c.volume) OVER own < max(c.volume) OVER own AS own_volume_varies,
        c.volume - avg(c.volume) OVER own AS extra_volume,
        c.work_time - avg(c.work_time) OVER own AS extra_hours
    FROM cleaned_jobs c JOIN jobs USING (job_id)
    WHERE c.equipment_name = 'Production Water-Bbl' AND contractor_id IS NOT NULL
    WINDOW own AS (PARTITION BY c.business_equipment_id, contractor_id))
SELECT business_equipment_id, count(*) AS n_jobs,
    if(min(volume) < max(volume), regr_slope(work_time, volume), NULL) AS slope,
    avg(work_time) - slope * avg(volume) AS intercept,
    if(slope IS NOT NULL AND min(work_time) < max(work_time), corr(work_time, volume) ^ 2, NULL) AS r_squared,
    if(bool_or(own_volume_varies), regr_slope(extra_hours, extra_volume), NULL) AS within_slope
FROM water GROUP BY business_equipment_id"""

VARIANCE_BY_DRIVER = f"""
WITH {CLEANED_JOBS},
factors AS (
    UNPIVOT (
        SELECT equipment_name, work_time, COLUMNS([
            'business_equipment_id', 'region', 'job_month', 'well_site_loc1', 'site_id', 'contractor_id',
            'worker_id'])::VARCHAR
        FROM cleaned_jobs JOIN (SELECT job_id, site_id, contractor_id, worker_id FROM jobs) USING (job_id))
    ON COLUMNS(* EXCLUDE (equipment_name, work_time)) INTO NAME driver_name VALUE level)
SELECT equipment_name, driver_name, count(*) AS n_jobs, count(DISTINCT level) AS n_levels,
    if(min(work_time) < max(work_time), 1 - avg((work_time - level_mean) ^ 2) / var_pop(work_time), NULL)
        AS explained_share,
    1 - (1 - explained_share) * (n_jobs - 1) / nullif(n_jobs - n_levels, 0) AS adjusted_share
FROM (
    SELECT *, avg(work_time) OVER (PARTITION BY equipment_name, driver_name, level) AS level_mean
    FROM factors)
GROUP BY equipment_name, driver_name"""
