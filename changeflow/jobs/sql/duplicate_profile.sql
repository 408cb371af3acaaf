-- Replayed and repeated rows per bronze table.
WITH c AS (
    SELECT 'bronze_customers' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_batch_id) FROM bronze_customers)) AS distinct_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_customers)) AS same_batch_repeats
    FROM bronze_customers
    UNION ALL
    SELECT 'bronze_orders', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_batch_id) FROM bronze_orders)),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_orders))
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_products', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_batch_id) FROM bronze_products)),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_products))
    FROM bronze_products
    UNION ALL
    SELECT 'bronze_product_prices', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_batch_id) FROM bronze_product_prices)),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_product_prices))
    FROM bronze_product_prices
)
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows, same_batch_repeats FROM c
