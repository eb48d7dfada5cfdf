-- The units sold to each country.
SELECT country, sum(quantity)::BIGINT AS total_sold_items
FROM fact_sales s
LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
GROUP BY ALL
ORDER BY total_sold_items DESC NULLS LAST
