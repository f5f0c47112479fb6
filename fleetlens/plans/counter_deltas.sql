-- Signed tick-to-tick change of every non-ignored active counter (outer-join formulation).
WITH s AS (SELECT DISTINCT server_name, collect_time, wait_type, wait_time_ms, waiting_tasks_count FROM wait_samples),
ticks AS (SELECT DISTINCT server_name, collect_time FROM wait_samples),
pt AS (SELECT server_name, collect_time,
              lag(collect_time) OVER (PARTITION BY server_name ORDER BY collect_time) AS prev_time
       FROM ticks),
c AS (SELECT * FROM s
      WHERE wait_time_ms IS NOT NULL AND waiting_tasks_count IS NOT NULL AND wait_time_ms > 0
        AND upper(wait_type) NOT IN ({ignored_wait_types})),
cur AS (SELECT pt.server_name, pt.collect_time, c.wait_type, c.wait_time_ms AS ms, c.waiting_tasks_count AS n
        FROM pt JOIN c ON c.server_name = pt.server_name AND c.collect_time = pt.collect_time
        WHERE pt.prev_time IS NOT NULL),
prv AS (SELECT pt.server_name, pt.collect_time, c.wait_type, c.wait_time_ms AS ms, c.waiting_tasks_count AS n
        FROM pt JOIN c ON c.server_name = pt.server_name AND c.collect_time = pt.prev_time)
SELECT coalesce(cur.server_name, prv.server_name) AS server_name,
       coalesce(cur.collect_time, prv.collect_time) AS collect_time,
       coalesce(cur.wait_type, prv.wait_type) AS wait_type,
       CAST(coalesce(cur.ms, 0) - coalesce(prv.ms, 0) AS BIGINT) AS delta_ms,
       CAST(coalesce(cur.n, 0) - coalesce(prv.n, 0) AS BIGINT) AS delta_count
FROM cur FULL OUTER JOIN prv
  ON cur.server_name = prv.server_name AND cur.collect_time = prv.collect_time AND cur.wait_type = prv.wait_type
