-- Latest central time per registry entry, 1900-01-01 without rows.
WITH reg AS (
  SELECT id, rtrim(server_name) AS server_name, cluster_group, lower(rtrim(server_name)) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(server_name)) ORDER BY id) AS rn FROM db_servers)
  WHERE rn = 1)
SELECT reg.server_name,
       coalesce((SELECT max(f.collect_time) FROM fleet_waits f WHERE lower(rtrim(f.server_name)) = reg.k),
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
FROM reg
