-- Per bronze table and batch: rows, null keys, distinct keys, rows without a stamp.
SELECT 'bronze_customers' AS table_name, _batch_id, count(*) AS row_count,
       count(*) FILTER (WHERE CustomerId IS NULL) AS null_key_rows, count(DISTINCT CustomerId) AS distinct_keys,
       count(*) FILTER (WHERE ModifiedDate IS NULL) AS null_sequence_rows
FROM bronze_customers GROUP BY _batch_id
UNION ALL
SELECT 'bronze_orders', _batch_id, count(*), count(*) FILTER (WHERE OrderId IS NULL), count(DISTINCT OrderId),
       count(*) FILTER (WHERE ModifiedDate IS NULL)
FROM bronze_orders GROUP BY _batch_id
UNION ALL
SELECT 'bronze_products', _batch_id, count(*), count(*) FILTER (WHERE ProductId IS NULL), count(DISTINCT ProductId),
       count(*) FILTER (WHERE ModifiedDate IS NULL)
FROM bronze_products GROUP BY _batch_id
UNION ALL
SELECT 'bronze_product_prices', _batch_id, count(*),
       count(*) FILTER (WHERE ProductId IS NULL OR CurrencyCode IS NULL),
       count(DISTINCT (ProductId, CurrencyCode)) FILTER (WHERE ProductId IS NOT NULL AND CurrencyCode IS NOT NULL),
       count(*) FILTER (WHERE ModifiedDate IS NULL)
FROM bronze_product_prices GROUP BY _batch_id
