-- The listed customers with a key.
SELECT count(customer_key) AS total_customers
FROM dim_customers
