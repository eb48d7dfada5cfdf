-- Each country's yearly sales against the mean and the previous period.
WITH periods AS (
    SELECT year(order_date)::INT AS order_year, country,
           sum(sales_amount)::BIGINT AS current_sales
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(current_sales) OVER entity // count(current_sales) OVER entity)::BIGINT AS avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE sign(diff_avg) WHEN 1 THEN 'Above Avg' WHEN -1 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       lag(current_sales) OVER (entity ORDER BY order_year) AS py_sales,
       current_sales - py_sales AS diff_py,
       CASE sign(diff_py) WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM periods
WINDOW entity AS (PARTITION BY country)
