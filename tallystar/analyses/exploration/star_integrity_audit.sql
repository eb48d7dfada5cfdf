-- The rows that fail each of ten integrity checks.
WITH faults AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(order_date) AS undated,
           count(*) - count(order_number) AS no_order_number,
           count(*) FILTER (NOT EXISTS (FROM dim_customers c WHERE c.customer_key = s.customer_key))
               AS orphan_customer,
           count(*) FILTER (NOT EXISTS (FROM dim_products p WHERE p.product_key = s.product_key))
               AS orphan_product,
           count(*) FILTER (sales_amount <> quantity::BIGINT * price) AS amount_mismatch,
           count(*) FILTER (shipping_date < order_date) AS shipped_before_order,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS repeated_line,
           count(*) FILTER (order_number IN (
               SELECT order_number FROM fact_sales GROUP BY ALL HAVING count(DISTINCT customer_key) > 1
           )) AS shared_order
    FROM fact_sales s
)
SELECT check_name, checked_rows, bad_rows
FROM faults UNPIVOT (bad_rows FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))
UNION ALL
SELECT 'repeated_customer_key', count(*), count(customer_key) - count(DISTINCT customer_key)
FROM dim_customers
UNION ALL
SELECT 'repeated_product_key', count(*), count(product_key) - count(DISTINCT product_key)
FROM dim_products
