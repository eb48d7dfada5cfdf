-- Each product name's monthly sales against the mean and the previous period.
WITH periods AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_name,
           sum(sales_amount)::BIGINT AS current_sales
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(current_sales) OVER entity // count(current_sales) OVER entity)::BIGINT AS avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE sign(diff_avg) WHEN 1 THEN 'Above Avg' WHEN -1 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       lag(current_sales) OVER (entity ORDER BY order_month) AS pm_sales,
       current_sales - pm_sales AS diff_pm,
       CASE sign(diff_pm) WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'No Change' END AS pm_change
FROM periods
WINDOW entity AS (PARTITION BY product_name)
