"""Jobs: each function reads the fleet tables from a folder and returns its result.

Every job takes ``(spark, data_dir)``; the tables are ``<data_dir>/<name>.parquet``.
Jobs that write (delta tables, the central table, payload files, settings,
version history, the outbox) write under a new folder of the cluster's shared
checkpoint folder and return what they wrote, read back.
"""
