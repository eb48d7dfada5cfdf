-- The customer keys that belong to one person, with that person's sales.
WITH RECURSIVE accounts AS (
    SELECT * FROM dim_customers WHERE customer_key IS NOT NULL
),
links AS (
    SELECT a.customer_key AS a, b.customer_key AS b FROM accounts a JOIN accounts b USING (customer_id)
    UNION ALL
    SELECT a.customer_key, b.customer_key FROM accounts a JOIN accounts b USING (customer_number)
    WHERE customer_number <> ''
),
reachable(customer_key, other) AS (
    SELECT customer_key, customer_key FROM accounts
    UNION
    SELECT customer_key, b FROM reachable JOIN links ON a = other
),
spending AS (
    SELECT customer_key AS other, sum(sales_amount) AS sales FROM fact_sales GROUP BY ALL
)
SELECT customer_key,
       min(other) AS master_key,
       count(*) AS group_size,
       coalesce(sum(sales), 0)::BIGINT AS group_sales
FROM reachable
LEFT JOIN spending USING (other)
GROUP BY ALL
