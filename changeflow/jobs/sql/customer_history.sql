-- Full history of every customer: one version per (CustomerId, ModifiedDate),
-- the greatest CustomerName then Email winning, open until the next date.
WITH versions AS (
    SELECT CustomerId, CustomerName, Email, ModifiedDate
    FROM bronze_customers
    WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY CustomerId, ModifiedDate
        ORDER BY CustomerName DESC NULLS LAST, Email DESC NULLS LAST
    ) = 1
)
SELECT *, ModifiedDate AS __START_AT,
       lead(ModifiedDate) OVER (PARTITION BY CustomerId ORDER BY ModifiedDate) AS __END_AT
FROM versions
