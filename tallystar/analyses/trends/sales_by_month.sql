-- Monthly sales, buyers and units on the first day of each month.
SELECT date_trunc('month', s.order_date)::DATE AS order_date,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales s
WHERE s.order_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
