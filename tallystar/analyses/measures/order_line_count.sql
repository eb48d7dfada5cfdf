-- The lines with an order number.
SELECT count(order_number) AS total_orders
FROM fact_sales
