-- The listed products of each category.
SELECT category, count(product_key) AS total_products
FROM dim_products
GROUP BY ALL
ORDER BY total_products DESC NULLS LAST
