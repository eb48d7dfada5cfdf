-- All customers in order of sales, with the running shares of revenue and of customers.
WITH buyers AS (
    SELECT customer_key, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER best_first AS sales_position,
       (sum(total_sales) OVER best_first)::BIGINT AS running_sales,
       100 * running_sales / nullif(sum(total_sales) OVER (), 0) AS running_percentage,
       100 * sales_position / count(*) OVER () AS customer_percentage
FROM buyers
WINDOW best_first AS (ORDER BY total_sales DESC, customer_key)
