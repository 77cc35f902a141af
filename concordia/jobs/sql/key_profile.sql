SELECT 'src_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT ORDER_ID FROM src_orders)) AS distinct_keys, CAST(count(*) FILTER (WHERE ORDER_ID IS NULL) AS BIGINT) AS null_key_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT ORDER_ID FROM src_orders)) AS BIGINT) AS duplicate_key_rows, (SELECT CAST(ORDER_ID AS VARCHAR) FROM src_orders WHERE ORDER_ID IS NOT NULL ORDER BY ORDER_ID LIMIT 1) AS min_key, (SELECT CAST(ORDER_ID AS VARCHAR) FROM src_orders WHERE ORDER_ID IS NOT NULL ORDER BY ORDER_ID DESC LIMIT 1) AS max_key FROM src_orders
UNION ALL
SELECT 'tgt_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT order_id FROM tgt_orders)) AS distinct_keys, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_key_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM tgt_orders)) AS BIGINT) AS duplicate_key_rows, (SELECT CAST(order_id AS VARCHAR) FROM tgt_orders WHERE order_id IS NOT NULL ORDER BY order_id LIMIT 1) AS min_key, (SELECT CAST(order_id AS VARCHAR) FROM tgt_orders WHERE order_id IS NOT NULL ORDER BY order_id DESC LIMIT 1) AS max_key FROM tgt_orders
UNION ALL
SELECT 'src_order_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT ORDER_ID, LINE_NO FROM src_order_lines)) AS distinct_keys, CAST(count(*) FILTER (WHERE ORDER_ID IS NULL OR LINE_NO IS NULL) AS BIGINT) AS null_key_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT ORDER_ID, LINE_NO FROM src_order_lines)) AS BIGINT) AS duplicate_key_rows, (SELECT CAST(ORDER_ID AS VARCHAR) || '|' || CAST(LINE_NO AS VARCHAR) FROM src_order_lines WHERE ORDER_ID IS NOT NULL AND LINE_NO IS NOT NULL ORDER BY ORDER_ID, LINE_NO LIMIT 1) AS min_key, (SELECT CAST(ORDER_ID AS VARCHAR) || '|' || CAST(LINE_NO AS VARCHAR) FROM src_order_lines WHERE ORDER_ID IS NOT NULL AND LINE_NO IS NOT NULL ORDER BY ORDER_ID DESC, LINE_NO DESC LIMIT 1) AS max_key FROM src_order_lines
UNION ALL
SELECT 'tgt_order_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT order_id, line_no FROM tgt_order_lines)) AS distinct_keys, CAST(count(*) FILTER (WHERE order_id IS NULL OR line_no IS NULL) AS BIGINT) AS null_key_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, line_no FROM tgt_order_lines)) AS BIGINT) AS duplicate_key_rows, (SELECT CAST(order_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR) FROM tgt_order_lines WHERE order_id IS NOT NULL AND line_no IS NOT NULL ORDER BY order_id, line_no LIMIT 1) AS min_key, (SELECT CAST(order_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR) FROM tgt_order_lines WHERE order_id IS NOT NULL AND line_no IS NOT NULL ORDER BY order_id DESC, line_no DESC LIMIT 1) AS max_key FROM tgt_order_lines
UNION ALL
SELECT 'src_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT CUSTOMER_ID FROM src_customers)) AS distinct_keys, CAST(count(*) FILTER (WHERE CUSTOMER_ID IS NULL) AS BIGINT) AS null_key_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT CUSTOMER_ID FROM src_customers)) AS BIGINT) AS duplicate_key_rows, (SELECT CAST(CUSTOMER_ID AS VARCHAR) FROM src_customers WHERE CUSTOMER_ID IS NOT NULL ORDER BY CUSTOMER_ID LIMIT 1) AS min_key, (SELECT CAST(CUSTOMER_ID AS VARCHAR) FROM src_customers WHERE CUSTOMER_ID IS NOT NULL ORDER BY CUSTOMER_ID DESC LIMIT 1) AS max_key FROM src_customers
UNION ALL
SELECT 'tgt_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_id FROM tgt_customers)) AS distinct_keys, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_key_rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM tgt_customers)) AS BIGINT) AS duplicate_key_rows, (SELECT CAST(customer_id AS VARCHAR) FROM tgt_customers WHERE customer_id IS NOT NULL ORDER BY customer_id LIMIT 1) AS min_key, (SELECT CAST(customer_id AS VARCHAR) FROM tgt_customers WHERE customer_id IS NOT NULL ORDER BY customer_id DESC LIMIT 1) AS max_key FROM tgt_customers
