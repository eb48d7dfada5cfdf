-- Each day's buyers and first-time buyers, and the buyers and sales of the trailing 90 days.
WITH visits AS (
    SELECT customer_key,
           order_date AS day,
           sum(sales_amount) AS sales,
           min(order_date) OVER (PARTITION BY customer_key) AS first_day
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_key, order_date
)
SELECT order_date,
       count(customer_key) FILTER (day = order_date) AS day_customers,
       count(customer_key) FILTER (day = order_date AND day = first_day) AS new_customers,
       count(DISTINCT customer_key) AS active_customers,
       coalesce(sum(sales), 0)::BIGINT AS window_sales
FROM (SELECT DISTINCT day AS order_date FROM visits)
JOIN visits ON day BETWEEN order_date - 89 AND order_date
GROUP BY order_date
