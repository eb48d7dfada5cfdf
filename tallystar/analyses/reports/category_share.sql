-- Each category's percentage of all sales to two decimals.
WITH parts AS (
    SELECT category, sum(sales_amount)::BIGINT AS total_sales
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    GROUP BY ALL
),
shares AS (
    SELECT *,
           (sum(total_sales) OVER ())::BIGINT AS overall_sales,
           100 * total_sales / nullif(overall_sales, 0) AS share
    FROM parts
)
SELECT * EXCLUDE (share), sign(share) * floor((abs(share) + 1e-9) * 100 + 0.5) / 100 AS percentage_of_total
FROM shares
ORDER BY total_sales DESC NULLS LAST
