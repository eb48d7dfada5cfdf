-- The VIP, regular and new customers.
WITH buyers AS (
    SELECT c.customer_key,
           sum(sales_amount) AS spending,
           date_diff('month', min(order_date), max(order_date)) AS lifespan
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    GROUP BY ALL
)
SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       count(customer_key) AS total_customers
FROM buyers
GROUP BY ALL
ORDER BY total_customers DESC
