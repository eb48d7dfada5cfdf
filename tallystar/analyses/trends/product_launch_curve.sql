-- Each product line's sales by the months since a product's launch.
WITH launches AS (
    SELECT product_key, product_line, min(start_date) AS launch_date
    FROM dim_products
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT product_line,
       date_diff('month', launch_date, order_date)::INT AS months_since_launch,
       count(DISTINCT product_key) AS selling_products,
       sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       total_sales // selling_products AS sales_per_product
FROM fact_sales
JOIN launches USING (product_key)
WHERE order_date IS NOT NULL
GROUP BY product_line, months_since_launch
