SELECT 'ORDERS' AS table_name, s.n AS source_rows, t.n AS target_rows, CASE WHEN s.n = t.n THEN 'MATCH' ELSE 'DIFF' END AS status FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM src_orders) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM tgt_orders) t
UNION ALL
SELECT 'ORDER_LINES' AS table_name, s.n AS source_rows, t.n AS target_rows, CASE WHEN s.n = t.n THEN 'MATCH' ELSE 'DIFF' END AS status FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM src_order_lines) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM tgt_order_lines) t
UNION ALL
SELECT 'CUSTOMERS' AS table_name, s.n AS source_rows, t.n AS target_rows, CASE WHEN s.n = t.n THEN 'MATCH' ELSE 'DIFF' END AS status FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM src_customers) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM tgt_customers) t
