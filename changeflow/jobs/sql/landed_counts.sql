-- Rows one poll of every enabled source lands.
SELECT 'customers' AS destination_table, count(*) AS rows_landed FROM src_customers
 WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_customers)
UNION ALL SELECT 'orders', count(*) FROM src_orders WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_orders)
UNION ALL SELECT 'products', count(*) FROM src_products WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_products)
UNION ALL SELECT 'product_prices', count(*) FROM src_product_prices
 WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_product_prices)
