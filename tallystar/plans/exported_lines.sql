-- The line of every row that the export format can carry.
WITH fields (source, texts, dates, quantity) AS (
    SELECT 'customers', list_value(*COLUMNS(*)), [birthdate, create_date], NULL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
    UNION ALL
    SELECT 'products', list_value(*COLUMNS(*)), [start_date], NULL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_products)
    UNION ALL
    SELECT 'sales', list_value(*COLUMNS(*)), [order_date, shipping_date, due_date], quantity::INT
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales)
)
SELECT source, array_to_string([coalesce(field, '') FOR field IN texts], ',') AS line
FROM fields
WHERE [field FOR field IN texts IF length(field) > 50 OR regexp_matches(field, '[,\r\n]')] = []
  AND [field FOR field IN dates IF year(field::DATE) NOT BETWEEN 1 AND 9999] = []
  AND coalesce(quantity, 0) BETWEEN 0 AND 255
