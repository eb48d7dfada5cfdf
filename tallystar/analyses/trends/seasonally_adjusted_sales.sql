-- Each category's monthly sales with their centred trend, seasonal index and adjusted value.
WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sum(sales_amount) AS sales
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT category, unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS month
    FROM sold
    GROUP BY category
),
series AS (
    SELECT c.category, c.month AS order_month, coalesce(sales, 0)::BIGINT AS total_sales
    FROM calendar c
    LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.order_month = c.month
),
trends AS (
    SELECT *,
           (sum(total_sales) OVER (months ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            + (lag(total_sales, 6) OVER months + lead(total_sales, 6) OVER months) / 2) / 12 AS trend
    FROM series
    WINDOW months AS (PARTITION BY category ORDER BY order_month)
),
factors AS (
    SELECT category, month(order_month) AS month_of_year, avg(total_sales / trend) AS factor
    FROM trends
    WHERE trend > 0
    GROUP BY ALL
),
indices AS (
    SELECT category, month_of_year, factor / avg(factor) OVER whole_year AS seasonal_index
    FROM factors
    WINDOW whole_year AS (PARTITION BY category)
    QUALIFY count(*) OVER whole_year = 12 AND avg(factor) OVER whole_year > 0
)
SELECT t.*, seasonal_index, CASE WHEN seasonal_index > 0 THEN total_sales / seasonal_index END AS adjusted_sales
FROM trends t
LEFT JOIN indices i ON i.category IS NOT DISTINCT FROM t.category AND month_of_year = month(order_month)
