-- The version of each customer valid on 2025-12-31.
WITH h AS (
    SELECT CustomerId, CustomerName, Email, ModifiedDate AS __START_AT,
           lead(ModifiedDate) OVER (PARTITION BY CustomerId ORDER BY ModifiedDate) AS __END_AT
    FROM (
        SELECT * FROM bronze_customers WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY CustomerId, ModifiedDate ORDER BY CustomerName DESC NULLS LAST, Email DESC NULLS LAST
        ) = 1
    )
)
SELECT * FROM h WHERE __START_AT <= DATE '2025-12-31' AND (__END_AT IS NULL OR __END_AT > DATE '2025-12-31')
