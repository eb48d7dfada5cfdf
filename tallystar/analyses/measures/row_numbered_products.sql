-- The five best product names with unique positions.
WITH revenue AS (
    SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)::INT AS rank_products
FROM revenue
QUALIFY rank_products <= 5
