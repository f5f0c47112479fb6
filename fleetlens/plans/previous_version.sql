-- Each version with the object's greatest earlier version.
SELECT h.object_id, h.version,
       (SELECT max(b.version) FROM config_history b WHERE b.object_id = h.object_id AND b.version < h.version)
         AS previous_version
FROM config_history h
