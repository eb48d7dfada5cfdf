-- The days between a customer's consecutive buying days, by the year of the later one.
WITH visits AS (
    SELECT order_date,
           date_diff('day', lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date), order_date) AS days
    FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales)
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
)
SELECT year(order_date)::INT AS order_year,
       count(*) AS repurchases,
       avg(days) AS avg_days,
       quantile_disc(days, 0.5)::INT AS median_days,
       quantile_disc(days, 0.75)::INT AS p75_days,
       quantile_disc(days, 0.95)::INT AS p95_days
FROM visits
WHERE days IS NOT NULL
GROUP BY ALL
