-- The product report as of 2025-07-01.
WITH sold AS (
    SELECT p.product_key, product_name, category, subcategory, cost,
           max(order_date) AS last_sale_date,
           date_diff('month', max(order_date), DATE '2025-07-01')::INT AS recency_in_months,
           date_diff('month', min(order_date), max(order_date))::INT AS lifespan,
           count(DISTINCT order_number) AS total_orders,
           sum(sales_amount)::BIGINT AS total_sales,
           sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT customer_key) AS total_customers,
           avg(sales_amount / quantity) FILTER (quantity <> 0) AS paid_per_unit
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date, recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer'
            WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers,
       sign(paid_per_unit) * floor((abs(paid_per_unit) + 1e-9) * 10 + 0.5) / 10 AS avg_selling_price,
       if(total_orders = 0, 0, total_sales // total_orders) AS avg_order_revenue,
       if(lifespan = 0, total_sales, total_sales // lifespan) AS avg_monthly_revenue
FROM sold
