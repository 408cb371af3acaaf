-- Full price history per product and currency.
WITH versions AS (
    SELECT ProductId, CurrencyCode, UnitPrice, ModifiedDate
    FROM bronze_product_prices
    WHERE ProductId IS NOT NULL AND CurrencyCode IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ProductId, CurrencyCode, ModifiedDate ORDER BY UnitPrice DESC NULLS LAST
    ) = 1
)
SELECT *, ModifiedDate AS __START_AT,
       lead(ModifiedDate) OVER (PARTITION BY ProductId, CurrencyCode ORDER BY ModifiedDate) AS __END_AT
FROM versions
