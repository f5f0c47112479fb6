-- Per registered server: rows above the export cursor, their time range, newest central time.
WITH reg AS (
  SELECT id, rtrim(server_name) AS server_name, cluster_group, lower(rtrim(server_name)) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(server_name)) ORDER BY id) AS rn FROM db_servers)
  WHERE rn = 1),
cur AS (
  SELECT coalesce(max(long_value), 0) AS cursor FROM meta_config
  WHERE lower(rtrim(key_name)) = 'elasticsearchintegration'
    AND lower(rtrim(sub_key_name)) = 'lastexportedid_waitsstatistics')
SELECT f.server_name, reg.cluster_group,
       CAST(sum(CASE WHEN f.id > (SELECT cursor FROM cur) THEN 1 ELSE 0 END) AS BIGINT) AS pending_rows,
       min(CASE WHEN f.id > (SELECT cursor FROM cur) THEN f.collect_time END) AS oldest_pending,
       max(CASE WHEN f.id > (SELECT cursor FROM cur) THEN f.collect_time END) AS newest_pending,
       max(f.collect_time) AS newest_central
FROM fleet_waits f JOIN reg ON lower(rtrim(f.server_name)) = reg.k
GROUP BY f.server_name, reg.cluster_group
