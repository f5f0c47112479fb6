-- Versions not yet alerted.
SELECT object_id, version, change_time FROM config_history WHERE alert_sent = false
