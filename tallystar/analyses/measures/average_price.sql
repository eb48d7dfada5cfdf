-- The mean line price in whole units.
SELECT (sum(price) // count(price))::BIGINT AS avg_price
FROM fact_sales
