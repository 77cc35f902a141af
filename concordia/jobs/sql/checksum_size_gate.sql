SELECT 'ORDERS' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, count(*) <= 50000 AS checksummed FROM src_orders
UNION ALL
SELECT 'ORDER_LINES' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, count(*) <= 50000 AS checksummed FROM src_order_lines
UNION ALL
SELECT 'CUSTOMERS' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, count(*) <= 50000 AS checksummed FROM src_customers
