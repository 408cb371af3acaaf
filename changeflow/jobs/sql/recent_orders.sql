-- Current orders dated on or after 2026-04-01, with no upper bound.
WITH orders AS (
    SELECT OrderId, CustomerId, OrderDate, TotalAmount, ModifiedDate FROM bronze_orders
    WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY OrderId
        ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
)
SELECT * FROM orders WHERE OrderDate >= DATE '2026-04-01'
