-- Rows of every table a transform writes.
WITH orders AS (
    SELECT * FROM bronze_orders
    WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY OrderId
        ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
)
SELECT 'silver_customers' AS table_name, count(DISTINCT (CustomerId, ModifiedDate)) AS row_count
FROM bronze_customers WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
UNION ALL SELECT 'silver_orders', count(*) FROM orders
UNION ALL SELECT 'silver_products', count(DISTINCT ProductId)
FROM bronze_products WHERE ProductId IS NOT NULL AND ModifiedDate IS NOT NULL
UNION ALL SELECT 'silver_product_prices', count(DISTINCT (ProductId, CurrencyCode, ModifiedDate))
FROM bronze_product_prices WHERE ProductId IS NOT NULL AND CurrencyCode IS NOT NULL AND ModifiedDate IS NOT NULL
UNION ALL SELECT 'gold_customer_order_summary', count(DISTINCT coalesce(CustomerId::VARCHAR, '<null>')) FROM orders
UNION ALL SELECT 'gold_daily_order_volume', count(DISTINCT OrderDate) FROM orders WHERE OrderDate >= DATE '2026-04-01'
