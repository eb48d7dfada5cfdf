-- The listed customers of each gender.
SELECT gender, count(customer_key) AS total_customers
FROM dim_customers
GROUP BY ALL
ORDER BY total_customers DESC NULLS LAST
