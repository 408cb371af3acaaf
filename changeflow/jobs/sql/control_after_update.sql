-- The control table after setting scd_type 2 on destination products as
-- data.eng.7 at 2026-07-01 06:00 UTC.
SELECT source_database, source_schema, source_table, destination_catalog, destination_schema,
       destination_table, driving_column, primary_keys,
       CASE WHEN destination_table = 'products' THEN 2 ELSE scd_type END AS scd_type,
       enabled,
       CASE WHEN destination_table = 'products' THEN 'data.eng.7' ELSE updated_by END AS updated_by,
       CASE WHEN destination_table = 'products' THEN TIMESTAMPTZ '2026-07-01 06:00:00+00' ELSE updated_at END AS updated_at
FROM ingest_control
