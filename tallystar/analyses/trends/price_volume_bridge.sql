-- Each category's yearly change in sales, split into volume, price, and products that came or went.
WITH yearly AS (
    SELECT product_key, year(order_date)::INT AS order_year,
           coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(quantity), 0) AS units
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(late.product_key, early.product_key) AS product_key,
           coalesce(late.order_year, early.order_year + 1) AS order_year,
           late.sales, early.sales AS earlier,
           coalesce((late.units - early.units) * early.sales // nullif(early.units, 0), 0) AS volume
    FROM yearly late
    FULL JOIN yearly early
        ON early.product_key IS NOT DISTINCT FROM late.product_key AND early.order_year + 1 = late.order_year
)
SELECT order_year, category,
       coalesce(sum(earlier), 0)::BIGINT AS previous_sales,
       sum(volume)::BIGINT AS volume_effect,
       coalesce(sum(sales - earlier - volume), 0)::BIGINT AS price_effect,
       sum(if(earlier IS NULL, sales, 0))::BIGINT AS added_sales,
       sum(if(sales IS NULL, -earlier, 0))::BIGINT AS dropped_sales,
       coalesce(sum(sales), 0)::BIGINT AS total_sales
FROM compared
LEFT JOIN dim_products USING (product_key)
WHERE order_year <= (SELECT max(order_year) FROM yearly)
GROUP BY ALL
