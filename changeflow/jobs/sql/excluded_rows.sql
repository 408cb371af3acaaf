-- Bronze rows kept out of silver per enabled store table.
SELECT 'customers' AS destination_table,
       count(*) FILTER (WHERE CustomerId IS NULL OR ModifiedDate IS NULL) AS excluded_rows,
       count(*) FILTER (WHERE CustomerId IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE ModifiedDate IS NULL) AS null_sequence_rows
FROM bronze_customers
UNION ALL
SELECT 'orders', count(*) FILTER (WHERE OrderId IS NULL OR ModifiedDate IS NULL),
       count(*) FILTER (WHERE OrderId IS NULL), count(*) FILTER (WHERE ModifiedDate IS NULL)
FROM bronze_orders
UNION ALL
SELECT 'products', count(*) FILTER (WHERE ProductId IS NULL OR ModifiedDate IS NULL),
       count(*) FILTER (WHERE ProductId IS NULL), count(*) FILTER (WHERE ModifiedDate IS NULL)
FROM bronze_products
UNION ALL
SELECT 'product_prices', count(*) FILTER (WHERE ProductId IS NULL OR CurrencyCode IS NULL OR ModifiedDate IS NULL),
       count(*) FILTER (WHERE ProductId IS NULL OR CurrencyCode IS NULL), count(*) FILTER (WHERE ModifiedDate IS NULL)
FROM bronze_product_prices
