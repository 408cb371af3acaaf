-- Every current order with the customer name valid on its order date.
WITH orders AS (
    SELECT OrderId, CustomerId, OrderDate FROM bronze_orders
    WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY OrderId
        ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
), versions AS (
    SELECT CustomerId, CustomerName, ModifiedDate AS valid_from,
           lead(ModifiedDate) OVER (PARTITION BY CustomerId ORDER BY ModifiedDate) AS valid_to
    FROM (
        SELECT * FROM bronze_customers WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY CustomerId, ModifiedDate ORDER BY CustomerName DESC NULLS LAST, Email DESC NULLS LAST
        ) = 1
    )
)
SELECT o.OrderId, o.CustomerId, o.OrderDate, v.CustomerName
FROM orders o LEFT JOIN versions v
  ON o.CustomerId = v.CustomerId AND v.valid_from <= o.OrderDate AND (v.valid_to IS NULL OR o.OrderDate < v.valid_to)
