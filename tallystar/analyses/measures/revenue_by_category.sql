-- The revenue of each category.
SELECT category, sum(sales_amount)::BIGINT AS total_revenue
FROM fact_sales s
LEFT JOIN dim_products p ON p.product_key = s.product_key
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST
