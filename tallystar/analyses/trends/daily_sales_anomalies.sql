-- Each day's sales against the 28 calendar days before it.
WITH days AS (
    SELECT order_date, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
lookback AS (
    SELECT order_date, order_date - unnest(range(1, 29))::INT AS earlier
    FROM days
    WHERE order_date - 28 >= (SELECT min(order_date) FROM days)
),
baselines AS (
    SELECT lookback.order_date,
           avg(coalesce(total_sales, 0)) AS baseline_mean,
           stddev_samp(coalesce(total_sales, 0)) AS deviation
    FROM lookback
    LEFT JOIN days ON days.order_date = lookback.earlier
    GROUP BY ALL
)
SELECT order_date,
       total_sales,
       baseline_mean,
       (total_sales - baseline_mean) / nullif(deviation, 0) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM days
LEFT JOIN baselines USING (order_date)
