-- Registry quality issues per name key.
WITH seen AS (
  SELECT lower(rtrim(server_name)) AS k FROM wait_samples
  UNION SELECT lower(rtrim(source_server)) FROM server_deltas
  UNION SELECT lower(rtrim(server_name)) FROM server_deltas
  UNION SELECT lower(rtrim(server_name)) FROM fleet_waits),
regs AS (SELECT lower(rtrim(server_name)) AS k, count(*) AS n FROM db_servers GROUP BY 1)
SELECT k AS name_key, 'unregistered' AS issue, CAST(0 AS BIGINT) AS registrations
FROM seen WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM regs)
UNION ALL
SELECT k, 'registered_twice', CAST(n AS BIGINT) FROM regs WHERE n >= 2
UNION ALL
SELECT k, 'no_data', CAST(n AS BIGINT) FROM regs WHERE k NOT IN (SELECT k FROM seen WHERE k IS NOT NULL)
