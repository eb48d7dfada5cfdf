-- Sales, buyers and units by quarter, month and weekday over all years.
WITH seasons AS (
    SELECT *, 'quarter' AS part_name, quarter(order_date) AS part_value FROM fact_sales
    UNION ALL
    SELECT *, 'month', month(order_date) FROM fact_sales
    UNION ALL
    SELECT *, 'weekday', isodow(order_date) FROM fact_sales
)
SELECT part_name,
       part_value::INT AS part_value,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_key) AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM seasons
WHERE order_date IS NOT NULL
GROUP BY ALL
