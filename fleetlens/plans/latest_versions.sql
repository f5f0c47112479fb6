-- Newest stored version of each object.
SELECT object_id, version, change_time, alert_sent
FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY version DESC) AS rn FROM config_history)
WHERE rn = 1
