"""DuckDB SQL equivalent of the overrun flags job."""

from fieldclock.plans.cleaning_sql import EXPECTED_HOURS

OVERRUN_FLAGS = f"""
WITH {EXPECTED_HOURS},
timers AS (
    SELECT DISTINCT job_id, start_time, end_time,
        (SELECT max(greatest(start_time, end_time)) FROM time_log) AS latest
    FROM time_log WHERE time_type = 'Work' AND start_time IS NOT NULL),
worked AS (
    SELECT job_id, status, expected_hours,
        sum(greatest(
            0, epoch_us(coalesce(end_time, if(status = 'complete', start_time, latest))) - epoch_us(start_time)
        )) / 3.6e9 AS worked_hours
    FROM jobs JOIN expectations USING (equipment_name, business_equipment_id) JOIN timers USING (job_id)
    WHERE status IN ('in progress', 'complete') AND expected_hours > 0 GROUP BY ALL)
SELECT *,
    CASE
        WHEN worked_hours > 1.5 * expected_hours THEN 'red'
        WHEN worked_hours > 1.25 * expected_hours THEN 'yellow'
        ELSE 'green' END AS alert_level
FROM worked"""
