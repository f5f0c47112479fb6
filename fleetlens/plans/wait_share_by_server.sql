-- Wait seconds per server, UTC day and type, and share of the server's daily total.
WITH daily AS (
  SELECT server_name, CAST(collect_time AT TIME ZONE 'UTC' AS DATE) AS day, wait_type, sum(wait_sec) AS wait_sec
  FROM fleet_waits GROUP BY 1, 2, 3)
SELECT server_name, day, wait_type, wait_sec,
       CASE WHEN sum(wait_sec) OVER (PARTITION BY server_name, day) = 0 THEN NULL
            ELSE CAST(wait_sec AS DOUBLE) / CAST(sum(wait_sec) OVER (PARTITION BY server_name, day) AS DOUBLE)
       END AS share
FROM daily
