-- The export cursor: greatest non-null cursor value, else 0.
WITH cur AS (
  SELECT coalesce(max(long_value), 0) AS cursor FROM meta_config
  WHERE lower(rtrim(key_name)) = 'elasticsearchintegration'
    AND lower(rtrim(sub_key_name)) = 'lastexportedid_waitsstatistics')
SELECT CAST(cursor AS BIGINT) AS cursor FROM cur
