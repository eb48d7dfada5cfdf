-- The first and last order dates and the months between them.
SELECT min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       date_diff('month', first_order_date, last_order_date)::INT AS order_range_months
FROM fact_sales
