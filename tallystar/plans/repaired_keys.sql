-- Each key of the repaired star, with its rows in the source and its lines and sales in the copy.
WITH lines AS (
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL AND product_key IS NOT NULL
),
mentions (entity, entity_key, is_listing, listed_on, sales_amount) AS (
    SELECT 'customer', customer_key, true, create_date, NULL FROM dim_customers
    UNION ALL SELECT 'product', product_key, true, start_date, NULL FROM dim_products
    UNION ALL SELECT 'customer', customer_key, false, NULL, sales_amount FROM lines
    UNION ALL SELECT 'product', product_key, false, NULL, sales_amount FROM lines
)
SELECT entity,
       entity_key,
       count(*) FILTER (is_listing) AS listed_rows,
       max(listed_on) AS kept_date,
       count(*) FILTER (NOT is_listing) AS order_lines,
       sum(sales_amount)::BIGINT AS total_sales
FROM mentions
WHERE entity_key IS NOT NULL
GROUP BY ALL
