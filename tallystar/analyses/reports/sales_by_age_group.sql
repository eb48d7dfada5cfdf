-- The listed customers of the customer report as of 2025-07-01, by age group and segment.
WITH buyers AS (
    SELECT 2025 - year(birthdate) AS age,
           date_diff('month', min(order_date), max(order_date)) AS lifespan,
           count(DISTINCT order_number) AS orders,
           sum(sales_amount) AS sales
    FROM fact_sales
    JOIN dim_customers USING (customer_key)
    WHERE order_date IS NOT NULL
    GROUP BY customer_key, customer_number, concat(first_name, ' ', last_name), age
)
SELECT CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
            WHEN age < 50 THEN '40-49' ELSE '50 and above' END AS age_group,
       if(lifespan >= 12 AND sales IS NOT NULL, if(sales > 5000, 'VIP', 'Regular'), 'New') AS customer_segment,
       count(*) AS total_customers,
       sum(orders)::BIGINT AS total_orders,
       sum(sales)::BIGINT AS total_sales,
       total_sales // total_customers AS sales_per_customer
FROM buyers
GROUP BY age_group, customer_segment
