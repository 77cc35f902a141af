SELECT 'source' AS side, 'APP' AS schema_name, 'ORDERS' AS table_name, CAST(count(*) AS BIGINT) AS rows_exact FROM src_orders
UNION ALL
SELECT 'target', 'public', 'orders', CAST(count(*) AS BIGINT) FROM tgt_orders
UNION ALL
SELECT 'source' AS side, 'APP' AS schema_name, 'ORDER_LINES' AS table_name, CAST(count(*) AS BIGINT) AS rows_exact FROM src_order_lines
UNION ALL
SELECT 'target', 'public', 'order_lines', CAST(count(*) AS BIGINT) FROM tgt_order_lines
UNION ALL
SELECT 'source' AS side, 'APP' AS schema_name, 'CUSTOMERS' AS table_name, CAST(count(*) AS BIGINT) AS rows_exact FROM src_customers
UNION ALL
SELECT 'target', 'public', 'customers', CAST(count(*) AS BIGINT) FROM tgt_customers
