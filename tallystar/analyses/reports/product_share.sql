-- Each product name's percentage of all sales.
WITH parts AS (
    SELECT product_name, sum(sales_amount)::BIGINT AS total_sales
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    GROUP BY ALL
)
SELECT *,
       (sum(total_sales) OVER ())::BIGINT AS overall_sales,
       100 * total_sales / nullif(overall_sales, 0) AS percentage_of_total
FROM parts
