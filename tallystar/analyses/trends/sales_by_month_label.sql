-- Monthly sales, buyers and units under month labels.
SELECT strftime(s.order_date, '%Y-%b') AS order_date,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales s
WHERE s.order_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
