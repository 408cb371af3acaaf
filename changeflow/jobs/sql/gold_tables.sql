-- The two gold tables with their comments and row counts.
WITH orders AS (
    SELECT * FROM bronze_orders
    WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY OrderId
        ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
)
SELECT 'gold_customer_order_summary' AS table_name,
       'Per-customer order totals, joined to the current customer record.' AS comment,
       count(DISTINCT coalesce(CustomerId::VARCHAR, '<null>')) AS row_count
FROM orders
UNION ALL
SELECT 'gold_daily_order_volume', 'Order counts and revenue by day, trailing 90 days.',
       count(DISTINCT OrderDate) FROM orders WHERE OrderDate >= DATE '2026-04-01'
