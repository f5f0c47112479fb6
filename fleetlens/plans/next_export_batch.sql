-- The 1000 lowest registered ids above the cursor.
WITH reg AS (
  SELECT id, rtrim(server_name) AS server_name, cluster_group, lower(rtrim(server_name)) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(server_name)) ORDER BY id) AS rn FROM db_servers)
  WHERE rn = 1),
cur AS (
  SELECT coalesce(max(long_value), 0) AS cursor FROM meta_config
  WHERE lower(rtrim(key_name)) = 'elasticsearchintegration'
    AND lower(rtrim(sub_key_name)) = 'lastexportedid_waitsstatistics')
SELECT f.*, reg.cluster_group FROM fleet_waits f JOIN reg ON lower(rtrim(f.server_name)) = reg.k
WHERE f.id > (SELECT cursor FROM cur)
ORDER BY f.id LIMIT 1000
