-- Open version of every customer's history.
SELECT CustomerId, CustomerName, Email, ModifiedDate,
       ModifiedDate AS __START_AT, CAST(NULL AS DATE) AS __END_AT
FROM bronze_customers
WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY CustomerId
    ORDER BY ModifiedDate DESC, CustomerName DESC NULLS LAST, Email DESC NULLS LAST
) = 1
