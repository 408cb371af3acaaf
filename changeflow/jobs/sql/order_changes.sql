-- Current orders that the batches after 532 inserted or changed.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY OrderId ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) AS place_after, row_number() OVER (
        PARTITION BY OrderId, _batch_id <= 532
        ORDER BY ModifiedDate DESC, CustomerId DESC NULLS LAST, OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST
    ) AS place_before
    FROM bronze_orders WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
), old AS (SELECT * FROM ranked WHERE place_before = 1 AND _batch_id <= 532)
SELECT n.OrderId, n.CustomerId, n.OrderDate, n.TotalAmount, n.ModifiedDate, CASE WHEN o.OrderId IS NULL THEN 'insert' ELSE 'update' END AS change
FROM ranked n LEFT JOIN old o ON n.OrderId = o.OrderId
WHERE n.place_after = 1 AND (
    o.OrderId IS NULL OR n.CustomerId IS DISTINCT FROM o.CustomerId OR n.OrderDate IS DISTINCT FROM o.OrderDate
    OR n.TotalAmount IS DISTINCT FROM o.TotalAmount OR n.ModifiedDate IS DISTINCT FROM o.ModifiedDate
)
