-- Wait seconds per hour in two 336-hour periods and their ratio.
WITH s AS (
  SELECT server_name, wait_type,
         coalesce(sum(CASE WHEN collect_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
                            AND collect_time < TIMESTAMPTZ '2026-03-29 00:00:00+00' THEN wait_sec END), 0) AS sb,
         coalesce(sum(CASE WHEN collect_time >= TIMESTAMPTZ '2026-03-29 00:00:00+00'
                            AND collect_time < TIMESTAMPTZ '2026-04-12 00:00:00+00' THEN wait_sec END), 0) AS sa
  FROM fleet_waits
  WHERE collect_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND collect_time < TIMESTAMPTZ '2026-04-12 00:00:00+00'
  GROUP BY 1, 2)
SELECT server_name, wait_type, CAST(sb AS DOUBLE) / 336 AS before_per_hour, CAST(sa AS DOUBLE) / 336 AS after_per_hour,
       CASE WHEN sb = 0 THEN NULL ELSE (CAST(sa AS DOUBLE) / 336) / (CAST(sb AS DOUBLE) / 336) END AS ratio
FROM s
