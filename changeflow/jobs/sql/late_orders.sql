-- Bronze order rows landed after a newer version of the order had landed.
WITH r AS (
    SELECT OrderId, ModifiedDate, _batch_id,
           max(ModifiedDate) OVER (PARTITION BY OrderId ORDER BY _batch_id
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen
    FROM bronze_orders WHERE OrderId IS NOT NULL AND ModifiedDate IS NOT NULL
)
SELECT * FROM r WHERE newer_seen > ModifiedDate
