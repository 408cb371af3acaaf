-- Price per product and currency valid at 2026-01-01 00:00:00.
WITH h AS (
    SELECT ProductId, CurrencyCode, UnitPrice, ModifiedDate,
           lead(ModifiedDate) OVER (PARTITION BY ProductId, CurrencyCode ORDER BY ModifiedDate) AS valid_to
    FROM (
        SELECT * FROM bronze_product_prices
        WHERE ProductId IS NOT NULL AND CurrencyCode IS NOT NULL AND ModifiedDate IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY ProductId, CurrencyCode, ModifiedDate ORDER BY UnitPrice DESC NULLS LAST
        ) = 1
    )
)
SELECT ProductId, CurrencyCode, UnitPrice, ModifiedDate AS valid_from FROM h
WHERE ModifiedDate <= TIMESTAMP '2026-01-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-01-01 00:00:00')
