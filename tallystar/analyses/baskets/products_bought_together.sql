-- The product pairs that at least three orders hold together, with confidence and lift.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT order_number, product_key FROM fact_sales)
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
),
pairs AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b
    FROM items a
    JOIN items b ON b.order_number = a.order_number AND b.product_key > a.product_key
    GROUP BY ALL
)
SELECT *,
       pair_orders / orders_a AS confidence_a,
       pair_orders / orders_b AS confidence_b,
       pair_orders * (SELECT count(DISTINCT order_number) FROM items) / (orders_a * orders_b) AS lift
FROM pairs
WHERE pair_orders >= 3
