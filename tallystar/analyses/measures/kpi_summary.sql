-- The six key metrics as names and values.
WITH metrics AS (
    SELECT sum(sales_amount)::BIGINT AS "Total Sales",
           sum(quantity)::BIGINT AS "Total Quantity",
           (sum(price) // count(price))::BIGINT AS "Average Price",
           count(DISTINCT order_number) AS "Total Orders",
           (SELECT count(DISTINCT product_name) FROM dim_products) AS "Total Products",
           (SELECT count(customer_key) FROM dim_customers) AS "Total Customers"
    FROM fact_sales
)
SELECT measure_name, measure_value
FROM metrics UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(*)))
