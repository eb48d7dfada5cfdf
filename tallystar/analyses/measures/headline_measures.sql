-- The eight headline measures in one row.
SELECT sum(sales_amount)::BIGINT AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       (sum(price) // count(price))::BIGINT AS avg_price,
       count(order_number) AS order_lines,
       count(DISTINCT order_number) AS total_orders,
       (SELECT count(product_name) FROM dim_products) AS total_products,
       (SELECT count(customer_key) FROM dim_customers) AS total_customers,
       count(DISTINCT customer_key) AS ordering_customers
FROM fact_sales
