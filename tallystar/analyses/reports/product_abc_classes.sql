-- Product names in classes A, B and C, by the share of sales that the better ones have brought already.
WITH names AS (
    SELECT product_name, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales, greatest(total_sales, 0) AS gain
    FROM fact_sales
    LEFT JOIN dim_products USING (product_key)
    GROUP BY product_name
),
running AS (
    SELECT *, sum(gain) OVER (ORDER BY total_sales DESC, product_name NULLS FIRST) AS so_far, sum(gain) OVER () AS whole
    FROM names
)
SELECT product_name, total_sales,
       100 * so_far / nullif(whole, 0) AS running_percentage,
       CASE WHEN 100 * (so_far - gain) < 80 * whole THEN 'A'
            WHEN 100 * (so_far - gain) < 95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM running
