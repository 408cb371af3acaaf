-- Full history of collective orders with validity intervals.
WITH versions AS (
    SELECT OrderId, CustomerId, OrderDate, TotalAmount, ModifiedDate
    FROM bronze_order_revisions
    WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY OrderId, ModifiedDate
        ORDER BY CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
)
SELECT *, ModifiedDate AS __START_AT, lead(ModifiedDate) OVER (PARTITION BY OrderId ORDER BY ModifiedDate) AS __END_AT
FROM versions
