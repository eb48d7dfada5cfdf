-- How customers move between segments from one year's end to the next.
WITH lines AS (
    SELECT * FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
year_ends AS (
    SELECT order_year,
           customer_key,
           sum(sales_amount) AS spending,
           date_diff('month', min(order_date), max(order_date)) AS lifespan,
           CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular'
                ELSE 'New' END AS customer_segment
    FROM (SELECT DISTINCT year(order_date)::INT AS order_year FROM lines)
    JOIN lines ON year(order_date) <= order_year
    GROUP BY order_year, customer_key
),
moves AS (
    SELECT *, lag(customer_segment) OVER (PARTITION BY customer_key ORDER BY order_year) AS previous_segment
    FROM year_ends
)
SELECT order_year, previous_segment, customer_segment, count(*) AS total_customers
FROM moves
GROUP BY ALL
