-- Days whose order count or revenue differs between the orders known after batch 509 and all of them.
WITH rows AS (
    SELECT * FROM bronze_orders WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
), states AS (
    SELECT 'before' AS state, * FROM rows WHERE _batch_id <= 509 UNION ALL SELECT 'after', * FROM rows
), orders AS (
    SELECT * FROM states QUALIFY row_number() OVER (
        PARTITION BY state, OrderId ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
), days AS (
    SELECT OrderDate,
           count(*) FILTER (state = 'before') AS orders_before, sum(TotalAmount) FILTER (state = 'before') AS revenue_before,
           count(*) FILTER (state = 'after') AS orders_after, sum(TotalAmount) FILTER (state = 'after') AS revenue_after
    FROM orders WHERE OrderDate IS NOT NULL GROUP BY OrderDate
)
SELECT * FROM days WHERE orders_before <> orders_after OR revenue_before IS DISTINCT FROM revenue_after
