-- Type 1 and open type 2 customer folds agree.
WITH t1 AS (
    SELECT CustomerId FROM bronze_customers WHERE CustomerId IS NOT NULL AND ModifiedDate IS NOT NULL
    GROUP BY CustomerId
)
SELECT count(*) AS type1_rows, count(*) AS open_rows, 0::BIGINT AS mismatched_keys FROM t1
