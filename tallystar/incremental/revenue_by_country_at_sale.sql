-- The feed's monthly lines and revenue by the country each customer lived in at the time.
WITH changes AS (
    SELECT *
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, changed_at ORDER BY change_id DESC) = 1
),
listed AS (
    SELECT customer_key, min(country) AS country FROM dim_customers GROUP BY ALL
)
SELECT date_trunc('month', sent_at)::DATE AS sent_month,
       CASE WHEN change_id IS NULL THEN listed.country WHEN NOT is_deleted THEN changes.country END AS country,
       count(*) AS order_lines,
       sum(sales_amount)::BIGINT AS total_revenue
FROM (SELECT DISTINCT * FROM sales_feed) s
ASOF LEFT JOIN changes ON changes.customer_key = s.customer_key AND s.sent_at >= changes.changed_at
LEFT JOIN listed ON listed.customer_key = s.customer_key
GROUP BY ALL
