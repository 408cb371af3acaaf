-- One row per order and modification time, the greatest payload winning.
SELECT OrderId, ModifiedDate, CustomerId, OrderDate, TotalAmount
FROM bronze_orders
WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY OrderId, ModifiedDate
    ORDER BY CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
) = 1
