-- Every version of each customer with the period in which it was valid.
WITH changes AS (
    SELECT *
    FROM customer_feed
    WHERE customer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key, changed_at ORDER BY change_id DESC) = 1
),
versions AS (
    SELECT *, false AS is_deleted,
           (SELECT min(changed_at) FROM changes WHERE changes.customer_key = c.customer_key) AS valid_to
    FROM dim_customers c
    WHERE customer_key IS NOT NULL
    UNION ALL BY NAME
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_key ORDER BY changed_at) AS valid_to
    FROM changes
)
SELECT customer_key, customer_id, customer_number, first_name, last_name,
       country, marital_status, gender, birthdate, create_date,
       change_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
WHERE NOT is_deleted
