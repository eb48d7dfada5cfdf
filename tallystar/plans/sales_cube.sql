-- Sales, units, orders and buyers for every subset of year, country and category.
WITH lines AS (
    SELECT s.*, year(order_date)::INT AS order_year, country, category
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    LEFT JOIN dim_products p ON p.product_key = s.product_key
)
SELECT grouping(order_year, country, category)::INT AS rolled_up,
       order_year, country, category,
       sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers
FROM lines
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
