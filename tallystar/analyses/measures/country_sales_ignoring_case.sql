-- Customers, revenue and units by country, ignoring case and trailing spaces.
WITH listed AS (
    SELECT lower(rtrim(country, ' ')) AS folded,
           count(DISTINCT country) AS spellings,
           count(customer_key) AS total_customers
    FROM dim_customers
    GROUP BY ALL
),
sold AS (
    SELECT lower(rtrim(country, ' ')) AS folded,
           sum(sales_amount)::BIGINT AS total_revenue,
           sum(quantity)::BIGINT AS total_sold_items
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
    GROUP BY ALL
)
SELECT coalesce(listed.folded, sold.folded) AS country,
       coalesce(spellings, 0) AS spellings,
       coalesce(total_customers, 0) AS total_customers,
       total_revenue,
       total_sold_items
FROM listed
FULL JOIN sold ON sold.folded IS NOT DISTINCT FROM listed.folded
