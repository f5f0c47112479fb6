-- Samples without ignored wait types.
SELECT * FROM wait_samples WHERE upper(wait_type) NOT IN ({ignored_wait_types})
