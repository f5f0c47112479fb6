-- Five wait types with most wait time per UTC day and cluster.
WITH reg AS (
  SELECT id, rtrim(server_name) AS server_name, cluster_group, lower(rtrim(server_name)) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(server_name)) ORDER BY id) AS rn FROM db_servers)
  WHERE rn = 1),
daily AS (
  SELECT CAST(f.collect_time AT TIME ZONE 'UTC' AS DATE) AS day, reg.cluster_group, f.wait_type,
         sum(f.wait_sec) AS wait_sec
  FROM fleet_waits f JOIN reg ON lower(rtrim(f.server_name)) = reg.k GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, cluster_group ORDER BY wait_sec DESC, wait_type) AS rank
  FROM daily)
SELECT day, cluster_group, CAST(rank AS INTEGER) AS rank, wait_type, wait_sec FROM ranked WHERE rank <= 5
