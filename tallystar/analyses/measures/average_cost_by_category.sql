-- The mean product cost of each category in whole units.
SELECT category, (sum(cost) // count(cost))::BIGINT AS avg_cost
FROM dim_products
GROUP BY ALL
ORDER BY avg_cost DESC NULLS LAST
