-- Source orders changed since the bronze watermark.
SELECT * FROM src_orders WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_orders)
