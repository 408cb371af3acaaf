-- The control table after disabling Orders as ops-admin at 2026-07-01 06:00 UTC.
SELECT source_database, source_schema, source_table, destination_catalog, destination_schema,
       destination_table, driving_column, primary_keys, scd_type,
       CASE WHEN source_table = 'Orders' THEN false ELSE enabled END AS enabled,
       CASE WHEN source_table = 'Orders' THEN 'ops-admin' ELSE updated_by END AS updated_by,
       CASE WHEN source_table = 'Orders' THEN TIMESTAMPTZ '2026-07-01 06:00:00+00' ELSE updated_at END AS updated_at
FROM ingest_control
