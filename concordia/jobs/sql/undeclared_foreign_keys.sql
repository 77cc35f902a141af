WITH cells AS (
  SELECT 'ORDERS' AS tab, 'ORDER_ID' AS col, CAST("ORDER_ID" AS VARCHAR) AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'CUSTOMER_ID' AS col, CAST("CUSTOMER_ID" AS VARCHAR) AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'ORDER_DATE' AS col, strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g') AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'STATUS' AS col, replace(replace(replace(rtrim("STATUS", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'TOTAL_AMOUNT' AS col, regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', '') AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'DISCOUNT_RATE' AS col, regexp_replace(CAST(CAST(CAST("DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', '') AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'CURRENCY' AS col, replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'SHIP_NOTE' AS col, replace(replace(replace(rtrim("SHIP_NOTE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'PRIORITY_FLAG' AS col, CAST("PRIORITY_FLAG" AS VARCHAR) AS value FROM src_orders
  UNION ALL SELECT 'ORDERS' AS tab, 'UPDATED_AT' AS col, strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g') AS value FROM src_orders
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'ORDER_ID' AS col, CAST("ORDER_ID" AS VARCHAR) AS value FROM src_order_lines
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'LINE_NO' AS col, CAST("LINE_NO" AS VARCHAR) AS value FROM src_order_lines
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'PRODUCT_CODE' AS col, replace(replace(replace(rtrim("PRODUCT_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_order_lines
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'QUANTITY' AS col, CAST("QUANTITY" AS VARCHAR) AS value FROM src_order_lines
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'UNIT_PRICE' AS col, regexp_replace(CAST(CAST("UNIT_PRICE" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', '') AS value FROM src_order_lines
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'TAX_RATE' AS col, regexp_replace(CAST(CAST(CAST("TAX_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', '') AS value FROM src_order_lines
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'SHIPPED_AT' AS col, strftime("SHIPPED_AT", '%Y-%m-%dT%H:%M:%S.%g') AS value FROM src_order_lines
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'WAREHOUSE' AS col, replace(replace(replace(rtrim("WAREHOUSE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_order_lines
  UNION ALL SELECT 'ORDER_LINES' AS tab, 'LINE_COMMENT' AS col, replace(replace(replace(rtrim("LINE_COMMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_order_lines
  UNION ALL SELECT 'CUSTOMERS' AS tab, 'CUSTOMER_ID' AS col, CAST("CUSTOMER_ID" AS VARCHAR) AS value FROM src_customers
  UNION ALL SELECT 'CUSTOMERS' AS tab, 'NAME' AS col, replace(replace(replace(rtrim("NAME", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_customers
  UNION ALL SELECT 'CUSTOMERS' AS tab, 'EMAIL' AS col, replace(replace(replace(rtrim("EMAIL", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_customers
  UNION ALL SELECT 'CUSTOMERS' AS tab, 'COUNTRY_CODE' AS col, replace(replace(replace(rtrim("COUNTRY_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_customers
  UNION ALL SELECT 'CUSTOMERS' AS tab, 'SEGMENT' AS col, replace(replace(replace(rtrim("SEGMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_customers
  UNION ALL SELECT 'CUSTOMERS' AS tab, 'CREDIT_LIMIT' AS col, regexp_replace(CAST(CAST("CREDIT_LIMIT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', '') AS value FROM src_customers
  UNION ALL SELECT 'CUSTOMERS' AS tab, 'CREATED_ON' AS col, strftime(CAST("CREATED_ON" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g') AS value FROM src_customers
  UNION ALL SELECT 'CUSTOMERS' AS tab, 'NOTES' AS col, replace(replace(replace(rtrim("NOTES", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_customers
  UNION ALL SELECT 'PAYMENTS' AS tab, 'PAYMENT_ID' AS col, CAST("PAYMENT_ID" AS VARCHAR) AS value FROM src_payments
  UNION ALL SELECT 'PAYMENTS' AS tab, 'ORDER_ID' AS col, CAST("ORDER_ID" AS VARCHAR) AS value FROM src_payments
  UNION ALL SELECT 'PAYMENTS' AS tab, 'PAYER_NO' AS col, replace(replace(replace(rtrim("PAYER_NO", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_payments
  UNION ALL SELECT 'PAYMENTS' AS tab, 'METHOD' AS col, replace(replace(replace(rtrim("METHOD", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_payments
  UNION ALL SELECT 'PAYMENTS' AS tab, 'AMOUNT' AS col, regexp_replace(CAST(CAST("AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', '') AS value FROM src_payments
  UNION ALL SELECT 'PAYMENTS' AS tab, 'REFERENCE' AS col, replace(replace(replace(rtrim("REFERENCE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅') AS value FROM src_payments
  UNION ALL SELECT 'PAYMENTS' AS tab, 'PREVIOUS_ID' AS col, CAST("PREVIOUS_ID" AS VARCHAR) AS value FROM src_payments
  UNION ALL SELECT 'PAYMENTS' AS tab, 'COMMITTED_AT' AS col, strftime(timezone('UTC', "COMMITTED_AT"), '%Y-%m-%dT%H:%M:%S.%g') AS value FROM src_payments
),
held AS (SELECT tab, col, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
parents AS (SELECT tab, col FROM cells GROUP BY ALL HAVING count(*) = count(DISTINCT value)),
facts AS (SELECT tab, col, count(*) AS distinct_values, sum(n) AS all_rows FROM held GROUP BY ALL),
found AS (
  SELECT c.tab AS child_table, c.col AS child_column, p.tab AS parent_table, p.col AS parent_column, count(*) AS n, sum(c.n) AS found_rows
  FROM held c JOIN (held JOIN parents USING (tab, col)) p ON c.value = p.value AND (c.tab, c.col) <> (p.tab, p.col)
  GROUP BY ALL
)
SELECT child_table, child_column, parent_table, parent_column, distinct_values,
  distinct_values - n AS missing_values, CAST(all_rows - found_rows AS BIGINT) AS orphan_rows
FROM found JOIN facts ON tab = child_table AND col = child_column
WHERE 100 * n >= 99 * distinct_values AND (child_table, child_column, parent_table, parent_column) NOT IN (
  SELECT (table_name, column_name, ref_table, ref_column) FROM cat_constraints WHERE side = 'ORA' AND kind = 'R')
