-- Every current price with its product's current name, category and list price.
WITH prices AS (
    SELECT * FROM bronze_product_prices WHERE ProductId IS NOT NULL AND CurrencyCode IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ProductId, CurrencyCode ORDER BY ModifiedDate DESC, UnitPrice DESC NULLS LAST) = 1
), products AS (
    SELECT * FROM bronze_products WHERE ProductId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ProductId ORDER BY ModifiedDate DESC, ProductName DESC NULLS LAST, Category DESC NULLS LAST, ListPrice DESC NULLS LAST
    ) = 1
)
SELECT p.ProductId, p.CurrencyCode, p.UnitPrice, p.ModifiedDate AS price_since, c.ProductName, c.Category, c.ListPrice
FROM prices p LEFT JOIN products c ON p.ProductId = c.ProductId
