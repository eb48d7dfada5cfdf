-- Revenue, cost of goods and gross margin by year and category.
WITH lines AS (
    SELECT year(order_date)::INT AS order_year, category, sales_amount,
           quantity::BIGINT * cost AS line_cost,
           sales_amount IS NOT NULL AND line_cost IS NOT NULL AS is_costed
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    WHERE order_date IS NOT NULL
)
SELECT order_year,
       category,
       count(*) FILTER (is_costed) AS costed_lines,
       count(*) FILTER (NOT is_costed) AS uncosted_lines,
       sum(if(is_costed, sales_amount, 0))::BIGINT AS costed_sales,
       sum(if(is_costed, line_cost, 0))::BIGINT AS total_cost,
       costed_sales - total_cost AS margin,
       100 * margin / nullif(costed_sales, 0) AS margin_percentage
FROM lines
GROUP BY order_year, category
