-- The totals of each segment of the two published reports.
WITH buyers AS (
    SELECT date_diff('month', min(order_date), max(order_date)) AS lifespan,
           count(DISTINCT order_number) AS orders,
           sum(sales_amount) AS sales,
           sum(quantity) AS units,
           max(order_date) AS latest
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    WHERE order_date IS NOT NULL
    GROUP BY c.customer_key, customer_number, concat(first_name, ' ', last_name), year(birthdate)
),
sold AS (
    SELECT count(DISTINCT order_number) AS orders,
           sum(sales_amount) AS sales,
           sum(quantity) AS units,
           max(order_date) AS latest
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    WHERE order_date IS NOT NULL
    GROUP BY p.product_key, product_name, category, subcategory, cost
),
report_rows AS (
    SELECT *, 'report_customers' AS report_name,
           CASE WHEN lifespan >= 12 AND sales > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND sales <= 5000 THEN 'Regular'
                ELSE 'New' END AS segment
    FROM buyers
    UNION ALL BY NAME
    SELECT *, 'report_products' AS report_name,
           CASE WHEN sales > 50000 THEN 'High-Performer'
                WHEN sales >= 10000 THEN 'Mid-Range'
                ELSE 'Low-Performer' END AS segment
    FROM sold
)
SELECT report_name,
       segment,
       count(*) AS report_rows,
       sum(orders)::BIGINT AS total_orders,
       sum(sales)::BIGINT AS total_sales,
       sum(units)::BIGINT AS total_quantity,
       max(latest) AS last_order_date
FROM report_rows
GROUP BY ALL
