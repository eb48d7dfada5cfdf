-- Recency, frequency and spending scores from 1 to 5 as of 2025-07-01.
WITH buyers AS (
    SELECT customer_key,
           (DATE '2025-07-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_number) AS total_orders,
           coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
