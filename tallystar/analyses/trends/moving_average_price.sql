-- Each product's monthly mean price and its mean over the last three selling months.
WITH prices AS (
    SELECT product_key,
           date_trunc('month', order_date)::DATE AS order_month,
           (sum(price) // count(price))::BIGINT AS avg_price
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(avg_price) OVER recent // count(avg_price) OVER recent)::BIGINT AS moving_average_price
FROM prices
WINDOW recent AS (PARTITION BY product_key ORDER BY order_month ROWS 2 PRECEDING)
