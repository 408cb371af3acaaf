-- Distinct destination names of the enabled control rows.
SELECT DISTINCT destination_table FROM ingest_control WHERE enabled
