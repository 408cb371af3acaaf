-- Keys and rows of the silver table of every enabled store table.
SELECT 'silver_customers' AS silver_table, 2 AS scd_type,
       count(DISTINCT CustomerId) AS key_count, count(DISTINCT (CustomerId, ModifiedDate)) AS row_count
FROM bronze_customers WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
UNION ALL
SELECT 'silver_orders', 1, count(DISTINCT OrderId), count(DISTINCT OrderId)
FROM bronze_orders WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
UNION ALL
SELECT 'silver_products', 1, count(DISTINCT ProductId), count(DISTINCT ProductId)
FROM bronze_products WHERE ProductId IS NOT NULL AND ModifiedDate IS NOT NULL
UNION ALL
SELECT 'silver_product_prices', 2, count(DISTINCT (ProductId, CurrencyCode)),
       count(DISTINCT (ProductId, CurrencyCode, ModifiedDate))
FROM bronze_product_prices WHERE ProductId IS NOT NULL AND CurrencyCode IS NOT NULL AND ModifiedDate IS NOT NULL
