-- Sales and orders at each depth of the product hierarchy, with each group's share of its parent.
WITH groups AS (
    SELECT (3 - bit_count(grouping(category, subcategory, product_name)))::INT AS depth,
           category, subcategory, product_name,
           sum(sales_amount)::BIGINT AS total_sales,
           count(DISTINCT order_number) AS total_orders
    FROM fact_sales s
    LEFT JOIN dim_products p ON p.product_key = s.product_key
    GROUP BY ROLLUP (category, subcategory, product_name)
    HAVING count(*) > 0
)
SELECT *,
       if(depth > 0, 100 * total_sales / nullif(sum(total_sales) OVER siblings, 0), NULL)
           AS percentage_of_parent
FROM groups
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, category, NULL), if(depth > 2, subcategory, NULL))
