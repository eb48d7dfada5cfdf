-- Each category's sales so far this year, against the same stretch of the year before.
WITH monthly AS (
    SELECT category, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           sum(sales_amount)::BIGINT AS total_sales
    FROM fact_sales
    LEFT JOIN dim_products USING (product_key)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
so_far AS (
    SELECT this.*,
           (sum(other.total_sales) FILTER (other.order_year = this.order_year))::BIGINT AS ytd_sales,
           (sum(other.total_sales) FILTER (other.order_year = this.order_year - 1))::BIGINT AS py_ytd_sales
    FROM monthly this
    JOIN monthly other ON other.category IS NOT DISTINCT FROM this.category AND other.order_month <= this.order_month
    GROUP BY ALL
)
SELECT *, 100 * (ytd_sales - py_ytd_sales) / nullif(abs(py_ytd_sales), 0) AS growth_percentage
FROM so_far
