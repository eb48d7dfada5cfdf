-- The warehouse's tables with their row counts, and its views. Where they live is up to the catalog.
SELECT 'dim_customers' AS table_name, 'BASE TABLE' AS table_type, count(*) AS row_count FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, 'BASE TABLE' AS table_type, count(*) AS row_count FROM dim_products
UNION ALL
SELECT 'fact_sales' AS table_name, 'BASE TABLE' AS table_type, count(*) AS row_count FROM fact_sales
UNION ALL
SELECT 'report_customers', 'VIEW', NULL
UNION ALL
SELECT 'report_products', 'VIEW', NULL
