-- Per server: ticks, span, resets, repeated and null rows.
WITH t AS (SELECT DISTINCT server_name, collect_time FROM wait_samples),
pt AS (SELECT server_name, collect_time,
              lag(collect_time) OVER (PARTITION BY server_name ORDER BY collect_time) AS prev_time FROM t),
v AS (SELECT DISTINCT server_name, collect_time, wait_type, wait_time_ms FROM wait_samples WHERE wait_time_ms IS NOT NULL),
resets AS (
  SELECT pt.server_name, count(DISTINCT pt.collect_time) AS resets
  FROM pt JOIN v c ON c.server_name = pt.server_name AND c.collect_time = pt.collect_time
          JOIN v p ON p.server_name = pt.server_name AND p.collect_time = pt.prev_time AND p.wait_type = c.wait_type
  WHERE c.wait_time_ms < p.wait_time_ms GROUP BY 1),
rows_ AS (
  SELECT server_name, count(*) AS n,
         sum(CASE WHEN wait_time_ms IS NULL OR waiting_tasks_count IS NULL THEN 1 ELSE 0 END) AS null_rows
  FROM wait_samples GROUP BY 1),
dist AS (SELECT server_name, count(*) AS n FROM (SELECT DISTINCT * FROM wait_samples) GROUP BY 1),
ticks AS (SELECT server_name, count(*) AS ticks, min(collect_time) AS first_tick, max(collect_time) AS last_tick
          FROM t GROUP BY 1)
SELECT ticks.server_name, CAST(ticks.ticks AS BIGINT) AS ticks, first_tick, last_tick,
       CAST(coalesce(resets.resets, 0) AS BIGINT) AS resets, CAST(rows_.n - dist.n AS BIGINT) AS repeated_rows,
       CAST(rows_.null_rows AS BIGINT) AS null_rows
FROM ticks JOIN rows_ USING (server_name) JOIN dist USING (server_name) LEFT JOIN resets USING (server_name)
