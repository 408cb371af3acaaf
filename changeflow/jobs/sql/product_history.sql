-- Full history of every product with validity intervals.
WITH versions AS (
    SELECT ProductId, ProductName, Category, ListPrice, Tags, Dimensions, ModifiedDate
    FROM bronze_products
    WHERE ProductId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ProductId, ModifiedDate
        ORDER BY ProductName DESC NULLS LAST, Category DESC NULLS LAST, ListPrice DESC NULLS LAST,
                 Tags DESC NULLS LAST, Dimensions DESC NULLS LAST
    ) = 1
)
SELECT *, ModifiedDate AS __START_AT,
       lead(ModifiedDate) OVER (PARTITION BY ProductId ORDER BY ModifiedDate) AS __END_AT
FROM versions
