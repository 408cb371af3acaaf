-- Source prices changed since the bronze watermark.
SELECT * FROM src_product_prices WHERE ModifiedDate > (SELECT max(ModifiedDate) FROM bronze_product_prices)
