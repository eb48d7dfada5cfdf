-- Lines shipped, lines shipped late and days to ship, by order month.
WITH lines AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           CASE WHEN shipping_date >= order_date THEN shipping_date - order_date END AS delay,
           shipping_date > due_date AS is_late
    FROM fact_sales
    WHERE order_date IS NOT NULL
),
months AS (
    SELECT order_month,
           count(*) AS order_lines,
           count(delay) AS shipped_lines,
           count(delay) FILTER (is_late) AS late_lines,
           avg(delay) AS avg_days,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM lines
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(50 * shipped_lines + 99) // 100]::INT AS median_days,
       delays[(95 * shipped_lines + 99) // 100]::INT AS p95_days
FROM months
