-- The five sold product names with the lowest revenue.
SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue
FROM fact_sales s
LEFT JOIN dim_products p ON p.product_key = s.product_key
GROUP BY ALL
ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST
LIMIT 5
