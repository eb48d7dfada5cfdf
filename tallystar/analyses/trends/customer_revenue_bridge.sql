-- Each year's change in sales, by what became of each customer and of the sales that name none.
WITH yearly AS (
    SELECT customer_key IS NOT NULL AS is_known, coalesce(customer_key, 0) AS customer,
           year(order_date)::INT AS order_year, coalesce(sum(sales_amount), 0) AS sales,
           order_year = min(order_year) OVER (PARTITION BY customer_key) AS is_first
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_key, order_year
),
compared AS (
    SELECT *
    FROM yearly
    FULL JOIN (SELECT is_known, customer, order_year + 1 AS order_year, sales AS earlier FROM yearly)
        USING (is_known, customer, order_year)
)
SELECT order_year,
       coalesce(sum(earlier), 0)::BIGINT AS previous_sales,
       sum(if(is_known AND is_first, sales, 0))::BIGINT AS new_sales,
       sum(if(is_known AND NOT is_first AND earlier IS NULL, sales, 0))::BIGINT AS won_back_sales,
       sum(if(is_known, greatest(sales - earlier, 0), 0))::BIGINT AS growth,
       sum(if(is_known, least(sales - earlier, 0), 0))::BIGINT AS decline,
       sum(if(is_known AND sales IS NULL, -earlier, 0))::BIGINT AS lost_sales,
       sum(if(is_known, 0, coalesce(sales, 0) - coalesce(earlier, 0)))::BIGINT AS unattributed_change,
       coalesce(sum(sales), 0)::BIGINT AS total_sales
FROM compared
WHERE order_year <= (SELECT max(order_year) FROM yearly)
GROUP BY order_year
