-- The listed customers of each country.
SELECT country, count(customer_key) AS total_customers
FROM dim_customers
GROUP BY ALL
ORDER BY total_customers DESC NULLS LAST
