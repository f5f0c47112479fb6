-- Wait seconds and counts per minute, cluster and wait type.
WITH reg AS (
  SELECT id, rtrim(server_name) AS server_name, cluster_group, lower(rtrim(server_name)) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(server_name)) ORDER BY id) AS rn FROM db_servers)
  WHERE rn = 1)
SELECT date_trunc('minute', f.collect_time AT TIME ZONE 'UTC') AS bucket_start, reg.cluster_group, f.wait_type,
       sum(f.wait_sec) AS wait_sec, CAST(sum(f.wait_count) AS BIGINT) AS wait_count
FROM fleet_waits f JOIN reg ON lower(rtrim(f.server_name)) = reg.k
GROUP BY 1, 2, 3
