-- Current customers whose key no longer exists at the source.
SELECT CustomerId, CustomerName, Email, ModifiedDate FROM bronze_customers
WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
  AND CustomerId NOT IN (SELECT CustomerId FROM src_customers)
QUALIFY row_number() OVER (
    PARTITION BY CustomerId ORDER BY ModifiedDate DESC, CustomerName DESC NULLS LAST, Email DESC NULLS LAST
) = 1
