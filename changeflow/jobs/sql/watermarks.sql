-- Watermark and last batch of every enabled store table.
SELECT 'customers' AS destination_table, CAST(max(ModifiedDate) AS TIMESTAMP) AS watermark, max(_batch_id) AS last_batch FROM bronze_customers
UNION ALL SELECT 'orders', max(ModifiedDate), max(_batch_id) FROM bronze_orders
UNION ALL SELECT 'products', max(ModifiedDate), max(_batch_id) FROM bronze_products
UNION ALL SELECT 'product_prices', max(ModifiedDate), max(_batch_id) FROM bronze_product_prices
