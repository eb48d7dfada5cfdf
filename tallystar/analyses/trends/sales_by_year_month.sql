-- Monthly sales, buyers and units by year and month number.
SELECT year(s.order_date)::INT AS order_year,
       month(s.order_date)::INT AS order_month,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales s
WHERE s.order_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
