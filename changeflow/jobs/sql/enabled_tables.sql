-- Enabled control rows with their nine settings.
SELECT source_database, source_schema, source_table, destination_catalog, destination_schema,
       destination_table, driving_column, primary_keys, scd_type
FROM ingest_control WHERE enabled
ORDER BY source_schema, source_table
