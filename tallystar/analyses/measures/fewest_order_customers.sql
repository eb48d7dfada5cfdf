-- The three buying customers with the fewest orders.
SELECT c.customer_key, first_name, last_name, count(DISTINCT order_number) AS total_orders
FROM fact_sales s
LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
GROUP BY ALL
ORDER BY total_orders, c.customer_key NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 3
