-- The rows of both reports and of the category shares when case and trailing spaces do not count.
-- Unicode lowers İ to an i with a combining dot, which DuckDB's lower() would drop.
WITH lines AS (
    SELECT * REPLACE (lower(replace(rtrim(order_number, ' '), 'İ', 'i̇')) AS order_number) FROM fact_sales
),
published AS (
    SELECT 'report_customers' AS report_name,
           c.customer_key AS entity_key,
           min(concat(first_name, ' ', last_name)) AS shown_name,
           CASE WHEN date_diff('month', min(order_date), max(order_date)) < 12 THEN 'New'
                WHEN sum(sales_amount) > 5000 THEN 'VIP'
                WHEN sum(sales_amount) <= 5000 THEN 'Regular'
                ELSE 'New' END AS segment,
           count(DISTINCT order_number) AS total_orders,
           sum(sales_amount) AS sales
    FROM lines s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    WHERE order_date IS NOT NULL
    GROUP BY c.customer_key, lower(replace(rtrim(customer_number, ' '), 'İ', 'i̇')),
             lower(replace(rtrim(concat(first_name, ' ', last_name), ' '), 'İ', 'i̇')), year(birthdate)
    UNION ALL
    SELECT 'report_products',
           p.product_key,
           min(product_name),
           CASE WHEN sum(sales_amount) > 50000 THEN 'High-Performer'
                WHEN sum(sales_amount) >= 10000 THEN 'Mid-Range'
                ELSE 'Low-Performer' END,
           count(DISTINCT order_number),
           sum(sales_amount)
    FROM lines s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    WHERE order_date IS NOT NULL
    GROUP BY p.product_key, lower(replace(rtrim(product_name, ' '), 'İ', 'i̇')),
             lower(replace(rtrim(category, ' '), 'İ', 'i̇')),
             lower(replace(rtrim(subcategory, ' '), 'İ', 'i̇')), cost
    UNION ALL
    SELECT 'category_share', NULL, min(category), NULL, NULL, sum(sales_amount)
    FROM lines s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    GROUP BY lower(replace(rtrim(category, ' '), 'İ', 'i̇'))
)
SELECT report_name, entity_key, lower(replace(rtrim(shown_name, ' '), 'İ', 'i̇')) AS folded_name, shown_name,
       segment, total_orders, sales::BIGINT AS total_sales
FROM published
