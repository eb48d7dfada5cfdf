-- The revenue of each buying customer.
SELECT c.customer_key, first_name, last_name, sum(sales_amount)::BIGINT AS total_revenue
FROM fact_sales s
LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST
