-- The lines that were open and overdue at the end of each day on which one was ordered, shipped or fell overdue.
WITH lines AS (
    SELECT *, coalesce(shipping_date, DATE 'infinity') AS closed
    FROM fact_sales
    WHERE closed >= order_date
),
days AS (
    SELECT order_date AS day FROM lines
    UNION SELECT shipping_date FROM lines WHERE shipping_date IS NOT NULL
    UNION SELECT due_date + 1 FROM lines WHERE due_date >= order_date AND due_date + 1 < closed
)
SELECT day,
       count(*) FILTER (order_date = day) AS ordered_lines,
       count(*) FILTER (closed = day) AS shipped_lines,
       count(*) FILTER (closed > day) AS open_lines,
       coalesce(sum(sales_amount) FILTER (closed > day), 0)::BIGINT AS open_sales,
       count(*) FILTER (closed > day AND due_date < day) AS overdue_lines
FROM days
JOIN lines ON day BETWEEN order_date AND closed
GROUP BY day
