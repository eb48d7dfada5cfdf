-- Each customer's percentage of all sales.
WITH parts AS (
    SELECT c.customer_key, sum(sales_amount)::BIGINT AS total_sales
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    GROUP BY ALL
)
SELECT *,
       (sum(total_sales) OVER ())::BIGINT AS overall_sales,
       100 * total_sales / nullif(overall_sales, 0) AS percentage_of_total
FROM parts
