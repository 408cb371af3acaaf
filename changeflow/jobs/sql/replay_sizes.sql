-- Customer history size after each landed batch, in batch order.
WITH pairs AS (
    SELECT CustomerId, ModifiedDate, min(_batch_id) AS b FROM bronze_customers
    WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL GROUP BY ALL
), keys AS (
    SELECT CustomerId, min(b) AS b FROM pairs GROUP BY ALL
), batches AS (
    SELECT DISTINCT _batch_id FROM bronze_customers
)
SELECT _batch_id,
       (SELECT count(*) FROM pairs WHERE b <= _batch_id) AS version_count,
       (SELECT count(*) FROM keys WHERE b <= _batch_id) AS customer_count,
       (SELECT count(*) FROM keys WHERE b <= _batch_id) AS open_count
FROM batches
