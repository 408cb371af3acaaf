-- Source products changed since the bronze watermark.
SELECT * FROM src_products WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_products)
