-- Every sold product name ranked by revenue in three ways.
WITH revenue AS (
    SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    GROUP BY ALL
)
SELECT *,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS rank_products,
       dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS dense_rank_products,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)
           AS row_number_products
FROM revenue
