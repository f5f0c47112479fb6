-- Distinct complete rows with wait time, in seconds.
SELECT DISTINCT server_name, collect_time, wait_type,
       CAST(CAST(wait_time_ms AS DECIMAL(19,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(22,3)) AS wait_s,
       waiting_tasks_count
FROM wait_samples
WHERE wait_time_ms IS NOT NULL AND waiting_tasks_count IS NOT NULL AND wait_time_ms > 0
