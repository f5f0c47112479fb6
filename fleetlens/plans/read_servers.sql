-- One registry entry per name key, lowest id.
WITH reg AS (
  SELECT id, rtrim(server_name) AS server_name, cluster_group, lower(rtrim(server_name)) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(server_name)) ORDER BY id) AS rn FROM db_servers)
  WHERE rn = 1)
SELECT id, server_name, cluster_group FROM reg
