-- The five best product names of each country and year, keeping ties.
WITH revenue AS (
    SELECT country, year(order_date)::INT AS order_year, product_name,
           sum(sales_amount)::BIGINT AS total_revenue
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY country, order_year ORDER BY total_revenue DESC NULLS LAST)::INT
           AS rank_products
FROM revenue
QUALIFY rank_products <= 5
