-- Sales by customer segment and product segment.
WITH lines AS (
    SELECT *,
           sum(sales_amount) OVER buyer AS spending,
           date_diff('month', min(order_date) OVER buyer, max(order_date) OVER buyer) AS lifespan,
           sum(sales_amount) OVER (PARTITION BY product_key) AS product_sales
    FROM fact_sales
    WHERE order_date IS NOT NULL
    WINDOW buyer AS (PARTITION BY customer_key)
)
SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       CASE WHEN product_sales > 50000 THEN 'High-Performer'
            WHEN product_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       count(DISTINCT product_key) AS total_products
FROM lines
WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
GROUP BY ALL
