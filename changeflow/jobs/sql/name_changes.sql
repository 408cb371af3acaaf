-- Every change of a customer's name between consecutive versions.
WITH v AS (
    SELECT CustomerId, CustomerName, ModifiedDate,
           lag(CustomerName) OVER (PARTITION BY CustomerId ORDER BY ModifiedDate) AS old_name,
           lag(ModifiedDate) OVER (PARTITION BY CustomerId ORDER BY ModifiedDate) AS prev_date
    FROM (
        SELECT * FROM bronze_customers WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY CustomerId, ModifiedDate ORDER BY CustomerName DESC NULLS LAST, Email DESC NULLS LAST
        ) = 1
    )
)
SELECT CustomerId, ModifiedDate AS changed_on, old_name, CustomerName AS new_name
FROM v WHERE prev_date IS NOT NULL AND old_name IS DISTINCT FROM CustomerName
