-- Customer order summary after one more poll, without orders and customers that are gone from their source.
WITH all_orders AS (
    SELECT OrderId, CustomerId, OrderDate, TotalAmount, ModifiedDate FROM bronze_orders
    UNION ALL
    SELECT * FROM src_orders WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_orders)
), all_customers AS (
    SELECT CustomerId, CustomerName, Email, ModifiedDate FROM bronze_customers
    UNION ALL
    SELECT * FROM src_customers WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_customers)
), orders AS (
    SELECT * FROM all_orders WHERE OrderId IN (SELECT OrderId FROM src_orders) AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY OrderId
        ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) = 1
), customers AS (
    SELECT * FROM all_customers WHERE CustomerId IN (SELECT CustomerId FROM src_customers) AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY CustomerId ORDER BY ModifiedDate DESC, CustomerName DESC NULLS LAST, Email DESC NULLS LAST
    ) = 1
)
SELECT o.CustomerId, c.CustomerName, count(o.OrderId) AS order_count, sum(o.TotalAmount) AS lifetime_value
FROM orders o LEFT JOIN customers c ON o.CustomerId = c.CustomerId
GROUP BY o.CustomerId, c.CustomerName
