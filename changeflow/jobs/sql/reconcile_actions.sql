-- Each destination labelled add, remove, change or keep, with the differing fields.
WITH desired AS (
    SELECT DISTINCT source_database AS source_catalog, source_schema, source_table, destination_catalog,
           destination_schema, destination_table, driving_column
    FROM ingest_control WHERE enabled
), applied AS (
    SELECT DISTINCT * FROM ingestion_objects
), joined AS (
    SELECT coalesce(d.destination_catalog, a.destination_catalog) AS destination_catalog,
           coalesce(d.destination_schema, a.destination_schema) AS destination_schema,
           coalesce(d.destination_table, a.destination_table) AS destination_table,
           d.destination_table IS NOT NULL AS in_desired, a.destination_table IS NOT NULL AS in_applied,
           list_filter([
               CASE WHEN d.driving_column IS DISTINCT FROM a.driving_column THEN 'driving_column' END,
               CASE WHEN d.source_catalog IS DISTINCT FROM a.source_catalog THEN 'source_catalog' END,
               CASE WHEN d.source_schema IS DISTINCT FROM a.source_schema THEN 'source_schema' END,
               CASE WHEN d.source_table IS DISTINCT FROM a.source_table THEN 'source_table' END
           ], lambda x: x IS NOT NULL) AS diff
    FROM desired d FULL OUTER JOIN applied a
      ON d.destination_catalog = a.destination_catalog AND d.destination_schema = a.destination_schema
     AND d.destination_table = a.destination_table
)
SELECT destination_catalog, destination_schema, destination_table,
       CASE WHEN NOT in_applied THEN 'add' WHEN NOT in_desired THEN 'remove'
            WHEN len(diff) > 0 THEN 'change' ELSE 'keep' END AS action,
       CASE WHEN in_applied AND in_desired AND len(diff) > 0 THEN list_sort(diff) ELSE []::VARCHAR[] END AS changed_fields
FROM joined
