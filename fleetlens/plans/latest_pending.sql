-- Highest pending version and latest pending time per object.
SELECT object_id, max(version) AS current_version, max(change_time) AS change_time
FROM config_history WHERE alert_sent = false GROUP BY object_id
