-- The gist of the exploration job as of 2025-07-01.
WITH order_dates AS (
    SELECT min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           date_diff('month', first_order_date, last_order_date)::INT AS order_range_months
    FROM fact_sales
),
ages AS (
    SELECT min(birthdate) AS oldest_birthdate,
           (2025 - year(oldest_birthdate))::INT AS oldest_age,
           max(birthdate) AS youngest_birthdate,
           (2025 - year(youngest_birthdate))::INT AS youngest_age
    FROM dim_customers
)
SELECT (SELECT count(*) FROM (SELECT DISTINCT country FROM dim_customers)) AS countries,
       (SELECT count(*) FROM (SELECT DISTINCT category, subcategory, product_name FROM dim_products))
           AS product_paths,
       *
FROM order_dates POSITIONAL JOIN ages
