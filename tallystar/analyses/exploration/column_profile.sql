-- Every column's declaration, null count and longest value.
WITH declared AS (
    SELECT 'dim_customers' AS table_name, cid, name AS column_name, type FROM pragma_table_info('dim_customers')
    UNION ALL
    SELECT 'dim_products' AS table_name, cid, name AS column_name, type FROM pragma_table_info('dim_products')
    UNION ALL
    SELECT 'fact_sales' AS table_name, cid, name AS column_name, type FROM pragma_table_info('fact_sales')
),
cells AS (
    SELECT 'dim_customers' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_products' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_sales' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
measured AS (
    SELECT table_name, column_name, count(*) - count(value) AS nulls, max(length(value)) AS longest
    FROM cells
    GROUP BY ALL
)
SELECT table_name,
       column_name,
       (cid + 1)::INT AS ordinal_position,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
       'YES' AS is_nullable,
       if(type = 'VARCHAR', 50, NULL) AS character_maximum_length,
       coalesce(nulls, 0) AS null_count,
       if(type = 'VARCHAR', longest, NULL)::INT AS max_length
FROM declared
LEFT JOIN measured USING (table_name, column_name)
