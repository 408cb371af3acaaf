-- Current state of every product, list and struct columns carried whole.
SELECT ProductId, ProductName, Category, ListPrice, Tags, Dimensions, ModifiedDate
FROM bronze_products
WHERE ProductId IS NOT NULL AND ModifiedDate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ProductId
    ORDER BY ModifiedDate DESC, ProductName DESC NULLS LAST, Category DESC NULLS LAST,
             ListPrice DESC NULLS LAST, Tags DESC NULLS LAST, Dimensions DESC NULLS LAST
) = 1
