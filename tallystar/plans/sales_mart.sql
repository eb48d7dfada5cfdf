-- Every order line with the attributes of each customer row and product row that has its key.
SELECT date_trunc('month', order_date)::DATE AS order_month,
       s.*,
       c.customer_key IS NOT NULL AS has_customer,
       customer_number, first_name, last_name, country, gender, birthdate,
       p.product_key IS NOT NULL AS has_product,
       product_name, category, subcategory, cost
FROM fact_sales s
LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
LEFT JOIN dim_products p ON p.product_key = s.product_key
