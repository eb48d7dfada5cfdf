-- Each monthly cohort's active customers and sales in each later month.
WITH firsts AS (
    SELECT customer_key, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM firsts
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_key) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales
JOIN members USING (customer_key)
WHERE order_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
