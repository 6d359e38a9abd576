"""DuckDB reference query for the final result of the work minutes stream."""

STREAM_WORK_MINUTES = """
SELECT job_id, count(*) AS n_intervals, count(*) - count(end_time) AS n_open,
    count(*) FILTER (first_received > end_time + INTERVAL 1 HOUR) AS n_late,
    floor(coalesce(sum(epoch_us(end_time) - epoch_us(start_time)), 0) / 6e7)::BIGINT AS work_minutes
FROM (
    SELECT job_id, worker_id, start_time, end_time, min(received_at) AS first_received
    FROM time_log WHERE time_type = 'Work' AND job_id IS NOT NULL GROUP BY ALL)
GROUP BY job_id"""
