-- The listed products with a name.
SELECT count(product_name) AS total_products
FROM dim_products
