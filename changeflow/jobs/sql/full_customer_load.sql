-- A first load takes every source row.
SELECT * FROM src_customers
