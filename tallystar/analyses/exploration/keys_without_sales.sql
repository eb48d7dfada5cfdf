-- The customers who never ordered and the products that never sold.
SELECT 'customer' AS entity, customer_key AS entity_key,
       count(*) AS listed_rows, min(create_date) AS listed_since
FROM dim_customers
ANTI JOIN fact_sales USING (customer_key)
WHERE customer_key IS NOT NULL
GROUP BY customer_key
UNION ALL
SELECT 'product', product_key, count(*), min(start_date)
FROM dim_products
ANTI JOIN fact_sales USING (product_key)
WHERE product_key IS NOT NULL
GROUP BY product_key
