-- Registered servers' local rows strictly after their central high-water mark.
WITH reg AS (
  SELECT id, rtrim(server_name) AS server_name, cluster_group, lower(rtrim(server_name)) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(server_name)) ORDER BY id) AS rn FROM db_servers)
  WHERE rn = 1),
marks AS (
  SELECT reg.k, coalesce(max(f.collect_time), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM reg LEFT JOIN fleet_waits f ON lower(rtrim(f.server_name)) = reg.k GROUP BY reg.k)
SELECT d.* FROM server_deltas d JOIN marks m ON lower(rtrim(d.source_server)) = m.k
WHERE d.collect_time > m.mark
