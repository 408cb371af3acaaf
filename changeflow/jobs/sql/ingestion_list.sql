-- The seven-field ingestion list of the enabled control rows.
SELECT source_database AS source_catalog, source_schema, source_table, destination_catalog,
       destination_schema, destination_table, driving_column
FROM ingest_control WHERE enabled
