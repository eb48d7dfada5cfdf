-- The customers' countries.
SELECT DISTINCT country
FROM dim_customers
ORDER BY ALL NULLS FIRST
