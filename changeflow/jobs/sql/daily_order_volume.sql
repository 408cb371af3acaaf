-- Order count and revenue per order date from 2026-04-01 (90 days before
-- 2026-06-30) on, over current orders.
WITH orders AS (
    SELECT * FROM bronze_orders
    WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY OrderId
        ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
)
SELECT OrderDate, count(OrderId) AS order_count, sum(TotalAmount) AS revenue
FROM orders
WHERE OrderDate >= DATE '2026-06-30' - INTERVAL 90 DAY
GROUP BY OrderDate
