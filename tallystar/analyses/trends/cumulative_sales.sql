-- Sales by year, their running total and the running mean of the mean prices.
WITH periods AS (
    SELECT date_trunc('year', order_date)::DATE AS period,
           sum(sales_amount)::BIGINT AS total_sales,
           sum(price) // count(price) AS mean_price
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT period AS order_date,
       total_sales,
       (sum(total_sales) OVER so_far)::BIGINT AS running_total_sales,
       (sum(mean_price) OVER so_far // count(mean_price) OVER so_far)::BIGINT AS moving_average_price
FROM periods
WINDOW so_far AS (ORDER BY period)
ORDER BY period
