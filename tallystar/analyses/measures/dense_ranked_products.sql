-- The product names with the five highest distinct revenues.
WITH revenue AS (
    SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    GROUP BY ALL
)
SELECT *,
       dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INT AS rank_products
FROM revenue
QUALIFY rank_products <= 5
