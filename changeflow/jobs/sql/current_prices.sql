-- Current price per product and currency.
SELECT ProductId, CurrencyCode, UnitPrice, ModifiedDate
FROM bronze_product_prices
WHERE ProductId IS NOT NULL AND CurrencyCode IS NOT NULL AND ModifiedDate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ProductId, CurrencyCode ORDER BY ModifiedDate DESC, UnitPrice DESC NULLS LAST
) = 1
