-- Rows per landed batch and the running greatest driving value, per enabled table.
WITH b AS (
    SELECT 'customers' AS destination_table, _batch_id, count(*) AS row_count, CAST(max(ModifiedDate) AS TIMESTAMP) AS m
    FROM bronze_customers GROUP BY _batch_id
    UNION ALL SELECT 'orders', _batch_id, count(*), max(ModifiedDate) FROM bronze_orders GROUP BY _batch_id
    UNION ALL SELECT 'products', _batch_id, count(*), max(ModifiedDate) FROM bronze_products GROUP BY _batch_id
    UNION ALL SELECT 'product_prices', _batch_id, count(*), max(ModifiedDate) FROM bronze_product_prices GROUP BY _batch_id
)
SELECT destination_table, _batch_id, row_count,
       max(m) OVER (PARTITION BY destination_table ORDER BY _batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM b
