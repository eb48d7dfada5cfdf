-- Control totals of the four results of the performance job.
WITH name_years AS (
    SELECT product_name, year(order_date) AS order_year, sum(sales_amount) AS sales
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
buyers AS (
    SELECT c.customer_key,
           sum(sales_amount) AS spending,
           date_diff('month', min(order_date), max(order_date)) AS lifespan
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    GROUP BY ALL
),
result_rows(result_name, label, measure) AS (
    SELECT 'cumulative_sales', strftime(order_date, '%Y'), sum(sales_amount)
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 2
    UNION ALL
    SELECT 'product_year_over_year',
           CASE sign(sales - lag(sales) OVER (PARTITION BY product_name ORDER BY order_year))
                WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'No Change' END,
           sales
    FROM name_years
    UNION ALL
    SELECT 'product_cost_segments',
           CASE WHEN cost < 100 THEN 'Below 100'
                WHEN cost <= 500 THEN '100-500'
                WHEN cost <= 1000 THEN '500-1000'
                ELSE 'Above 1000' END,
           count(product_key)
    FROM dim_products
    GROUP BY 2
    UNION ALL
    SELECT 'customer_segments',
           CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular'
                ELSE 'New' END,
           count(customer_key)
    FROM buyers
    GROUP BY 2
)
SELECT result_name, label, count(*) AS result_rows, sum(measure)::BIGINT AS control_total
FROM result_rows
GROUP BY ALL
