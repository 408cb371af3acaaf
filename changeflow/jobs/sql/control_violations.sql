-- Every control row and the rules it breaks.
WITH uses AS (
    SELECT destination_table, count(*) AS n FROM ingest_control
    WHERE enabled AND destination_table IS NOT NULL GROUP BY destination_table
), checked AS (
    SELECT c.*, u.n FROM ingest_control c LEFT JOIN uses u USING (destination_table)
)
SELECT source_database, source_schema, source_table, destination_table, enabled, 'null_required' AS violation
FROM checked
WHERE source_database IS NULL OR source_schema IS NULL OR source_table IS NULL OR destination_catalog IS NULL
   OR destination_schema IS NULL OR destination_table IS NULL OR driving_column IS NULL OR primary_keys IS NULL
   OR scd_type IS NULL OR enabled IS NULL
UNION ALL
SELECT source_database, source_schema, source_table, destination_table, enabled, 'bad_scd_type'
FROM checked WHERE scd_type NOT IN (1, 2)
UNION ALL
SELECT source_database, source_schema, source_table, destination_table, enabled, 'empty_keys'
FROM checked WHERE len(primary_keys) = 0
UNION ALL
SELECT source_database, source_schema, source_table, destination_table, enabled, 'duplicate_destination'
FROM checked WHERE enabled AND n > 1
