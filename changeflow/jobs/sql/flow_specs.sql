-- Silver flows asked for by the enabled control rows.
SELECT 'silver_' || destination_table AS silver_table, 'raw_' || destination_table AS source_view,
       primary_keys AS keys, driving_column AS sequence_by, scd_type
FROM ingest_control WHERE enabled
