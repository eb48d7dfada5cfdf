-- Why each report's revenue differs from total sales.
WITH lines AS (
    SELECT 'report_customers' AS report_name, order_date, sales_amount,
           (SELECT count(*) FROM dim_customers c WHERE c.customer_key = s.customer_key) AS matches
    FROM fact_sales s
    UNION ALL
    SELECT 'report_products', order_date, sales_amount,
           (SELECT count(*) FROM dim_products p WHERE p.product_key = s.product_key)
    FROM fact_sales s
),
amounts AS (
    SELECT report_name, matches,
           coalesce(sales_amount, 0) AS amount,
           if(order_date IS NULL, 0, amount) AS dated_amount
    FROM (VALUES ('report_customers'), ('report_products')) reports(report_name)
    LEFT JOIN lines USING (report_name)
)
SELECT report_name,
       sum(amount)::BIGINT AS fact_total,
       sum(amount - dated_amount)::BIGINT AS undated_sales,
       sum(dated_amount * greatest(matches - 1, 0))::BIGINT AS repeated_key_sales,
       sum(if(matches = 0, dated_amount, 0))::BIGINT AS orphan_sales,
       sum(dated_amount * greatest(matches, 1))::BIGINT AS report_total
FROM amounts
GROUP BY ALL
