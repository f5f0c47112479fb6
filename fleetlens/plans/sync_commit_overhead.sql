-- Replica commit waits against local log-write waits per server and UTC day.
WITH d AS (
  SELECT server_name, CAST(collect_time AT TIME ZONE 'UTC' AS DATE) AS day,
         coalesce(sum(CASE WHEN wait_type = 'HADR_SYNC_COMMIT' THEN wait_sec END), 0) AS sync_commit_sec,
         coalesce(sum(CASE WHEN wait_type = 'WRITELOG' THEN wait_sec END), 0) AS log_write_sec
  FROM fleet_waits WHERE wait_type IN ('HADR_SYNC_COMMIT', 'WRITELOG')
  GROUP BY 1, 2)
SELECT server_name, day, sync_commit_sec, log_write_sec,
       CASE WHEN log_write_sec = 0 THEN NULL ELSE CAST(sync_commit_sec AS DOUBLE) / CAST(log_write_sec AS DOUBLE) END
         AS ratio
FROM d
