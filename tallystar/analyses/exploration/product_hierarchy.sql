-- Every path of category, subcategory and product name.
SELECT DISTINCT category, subcategory, product_name
FROM dim_products
ORDER BY ALL NULLS FIRST
