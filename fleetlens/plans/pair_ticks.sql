-- Each tick with the server's previous and next tick.
WITH t AS (SELECT DISTINCT server_name, collect_time FROM wait_samples)
SELECT server_name, collect_time,
       lag(collect_time) OVER (PARTITION BY server_name ORDER BY collect_time) AS prev_time,
       lead(collect_time) OVER (PARTITION BY server_name ORDER BY collect_time) AS next_time
FROM t
