-- Local rows stamped with the server they were read from.
SELECT * FROM server_deltas WHERE lower(rtrim(server_name)) = lower(rtrim(source_server))
