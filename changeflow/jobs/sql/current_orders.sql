-- Current state of every order: per OrderId the row with the greatest
-- ModifiedDate, ties going to the greatest CustomerId, OrderDate, TotalAmount.
SELECT OrderId, CustomerId, OrderDate, TotalAmount, ModifiedDate
FROM bronze_orders
WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY OrderId
    ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
) = 1
