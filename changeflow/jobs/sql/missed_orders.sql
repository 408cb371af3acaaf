-- Source orders stamped at or below the watermark that never reached bronze.
SELECT s.* FROM src_orders s
WHERE s.ModifiedDate <= (SELECT max(ModifiedDate) FROM bronze_orders)
  AND NOT EXISTS (
      SELECT 1 FROM bronze_orders b
      WHERE b.OrderId IS NOT DISTINCT FROM s.OrderId AND b.CustomerId IS NOT DISTINCT FROM s.CustomerId
        AND b.OrderDate IS NOT DISTINCT FROM s.OrderDate AND b.TotalAmount IS NOT DISTINCT FROM s.TotalAmount
        AND b.ModifiedDate IS NOT DISTINCT FROM s.ModifiedDate)
