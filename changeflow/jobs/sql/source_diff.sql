-- Orders on which the live source and current silver disagree.
WITH silver AS (
    SELECT * FROM bronze_orders
    WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY OrderId
        ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
)
SELECT coalesce(s.OrderId, v.OrderId) AS OrderId,
       CASE WHEN v.OrderId IS NULL THEN 'missing_in_silver'
            WHEN s.OrderId IS NULL THEN 'missing_in_source'
            ELSE 'different' END AS status
FROM src_orders s FULL OUTER JOIN silver v ON s.OrderId = v.OrderId
WHERE s.OrderId IS NULL OR v.OrderId IS NULL
   OR s.CustomerId IS DISTINCT FROM v.CustomerId OR s.OrderDate IS DISTINCT FROM v.OrderDate
   OR s.TotalAmount IS DISTINCT FROM v.TotalAmount OR s.ModifiedDate IS DISTINCT FROM v.ModifiedDate
