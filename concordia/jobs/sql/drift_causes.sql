WITH src_orders_rows AS (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("STATUS", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("SHIP_NOTE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("PRIORITY_FLAG" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM src_orders),
tgt_orders_rows AS (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("priority_flag" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM tgt_orders),
orders_kinds AS (
  SELECT CASE WHEN s.n IS NULL THEN t.k0 ELSE s.k0 END AS k0, coalesce(s.n, 0) AS s, coalesce(t.n, 0) AS t,
    CASE WHEN s.n > 1 OR t.n > 1 THEN 'duplicate' WHEN t.n IS NULL THEN 'missing'
         WHEN s.n IS NULL THEN 'extra' WHEN s.r <> t.r THEN 'changed' END AS kind
  FROM (SELECT ORDER_ID AS k0, count(*) AS n, min(r) AS r FROM src_orders_rows GROUP BY ALL) s
  FULL JOIN (SELECT ORDER_ID AS k0, count(*) AS n, min(r) AS r FROM tgt_orders_rows GROUP BY ALL) t ON s.k0 IS NOT DISTINCT FROM t.k0
),
src_order_lines_rows AS (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("LINE_NO" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("PRODUCT_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("QUANTITY" AS VARCHAR), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("UNIT_PRICE" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("TAX_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime("SHIPPED_AT", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("WAREHOUSE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("LINE_COMMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_order_lines),
tgt_order_lines_rows AS (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("line_no" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("product_code", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("quantity" AS VARCHAR), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("unit_price" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("tax_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime("shipped_at", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("warehouse", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("line_comment", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM tgt_order_lines),
order_lines_kinds AS (
  SELECT CASE WHEN s.n IS NULL THEN t.k0 ELSE s.k0 END AS k0, CASE WHEN s.n IS NULL THEN t.k1 ELSE s.k1 END AS k1, coalesce(s.n, 0) AS s, coalesce(t.n, 0) AS t,
    CASE WHEN s.n > 1 OR t.n > 1 THEN 'duplicate' WHEN t.n IS NULL THEN 'missing'
         WHEN s.n IS NULL THEN 'extra' WHEN s.r <> t.r THEN 'changed' END AS kind
  FROM (SELECT ORDER_ID AS k0, LINE_NO AS k1, count(*) AS n, min(r) AS r FROM src_order_lines_rows GROUP BY ALL) s
  FULL JOIN (SELECT ORDER_ID AS k0, LINE_NO AS k1, count(*) AS n, min(r) AS r FROM tgt_order_lines_rows GROUP BY ALL) t ON s.k0 IS NOT DISTINCT FROM t.k0 AND s.k1 IS NOT DISTINCT FROM t.k1
),
src_customers_rows AS (SELECT *, coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("NAME", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("EMAIL", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("COUNTRY_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("SEGMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("CREDIT_LIMIT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime(CAST("CREATED_ON" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("NOTES", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_customers),
tgt_customers_rows AS (SELECT *, coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("name", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("email", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("country_code", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("segment", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("credit_limit" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime(CAST("created_on" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("notes", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM tgt_customers),
customers_kinds AS (
  SELECT CASE WHEN s.n IS NULL THEN t.k0 ELSE s.k0 END AS k0, coalesce(s.n, 0) AS s, coalesce(t.n, 0) AS t,
    CASE WHEN s.n > 1 OR t.n > 1 THEN 'duplicate' WHEN t.n IS NULL THEN 'missing'
         WHEN s.n IS NULL THEN 'extra' WHEN s.r <> t.r THEN 'changed' END AS kind
  FROM (SELECT CUSTOMER_ID AS k0, count(*) AS n, min(r) AS r FROM src_customers_rows GROUP BY ALL) s
  FULL JOIN (SELECT CUSTOMER_ID AS k0, count(*) AS n, min(r) AS r FROM tgt_customers_rows GROUP BY ALL) t ON s.k0 IS NOT DISTINCT FROM t.k0
),
fields AS (
  SELECT 'ORDERS' AS table_name, 'order_id' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."ORDER_ID" AS x, t."order_id" AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'customer_id' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."CUSTOMER_ID" AS x, t."customer_id" AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'order_date' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN (epoch_ms(x) - epoch_ms(y)) % 3600000 = 0 THEN 'hours' ELSE 'other' END AS cause
  FROM (SELECT date_trunc('millisecond', s."ORDER_DATE") AS x, date_trunc('millisecond', t."order_date") AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'status' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."STATUS", ' ') AS x, rtrim(t."status", ' ') AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'total_amount' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."TOTAL_AMOUNT" AS x, t."total_amount" AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'discount_rate' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT CAST(CAST(s."DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS x, CAST(CAST(t."discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'currency' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."CURRENCY", ' ') AS x, rtrim(t."currency", ' ') AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'ship_note' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."SHIP_NOTE", ' ') AS x, rtrim(t."ship_note", ' ') AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'priority_flag' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."PRIORITY_FLAG" AS x, t."priority_flag" AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDERS' AS table_name, 'updated_at' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN (epoch_ms(x) - epoch_ms(y)) % 3600000 = 0 THEN 'hours' ELSE 'other' END AS cause
  FROM (SELECT date_trunc('millisecond', s."UPDATED_AT") AS x, date_trunc('millisecond', t."updated_at") AS y, coalesce((s.ORDER_DATE >= TIMESTAMP '2024-07-01' OR s.UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'), false) AS late FROM orders_kinds, src_orders s, tgt_orders t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'order_id' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."ORDER_ID" AS x, t."order_id" AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'line_no' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."LINE_NO" AS x, t."line_no" AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'product_code' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."PRODUCT_CODE", ' ') AS x, rtrim(t."product_code", ' ') AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'quantity' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."QUANTITY" AS x, t."quantity" AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'unit_price' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."UNIT_PRICE" AS x, t."unit_price" AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'tax_rate' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT CAST(CAST(s."TAX_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS x, CAST(CAST(t."tax_rate" AS VARCHAR) AS DECIMAL(38,9)) AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'shipped_at' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN (epoch_ms(x) - epoch_ms(y)) % 3600000 = 0 THEN 'hours' ELSE 'other' END AS cause
  FROM (SELECT date_trunc('millisecond', s."SHIPPED_AT") AS x, date_trunc('millisecond', t."shipped_at") AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'warehouse' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."WAREHOUSE", ' ') AS x, rtrim(t."warehouse", ' ') AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'ORDER_LINES' AS table_name, 'line_comment' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."LINE_COMMENT", ' ') AS x, rtrim(t."line_comment", ' ') AS y, coalesce(false, false) AS late FROM order_lines_kinds, src_order_lines s, tgt_order_lines t
    WHERE kind = 'changed' AND s.ORDER_ID IS NOT DISTINCT FROM k0 AND t.ORDER_ID IS NOT DISTINCT FROM k0 AND s.LINE_NO IS NOT DISTINCT FROM k1 AND t.LINE_NO IS NOT DISTINCT FROM k1)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'CUSTOMERS' AS table_name, 'customer_id' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."CUSTOMER_ID" AS x, t."customer_id" AS y, coalesce(false, false) AS late FROM customers_kinds, src_customers s, tgt_customers t
    WHERE kind = 'changed' AND s.CUSTOMER_ID IS NOT DISTINCT FROM k0 AND t.CUSTOMER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'CUSTOMERS' AS table_name, 'name' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."NAME", ' ') AS x, rtrim(t."name", ' ') AS y, coalesce(false, false) AS late FROM customers_kinds, src_customers s, tgt_customers t
    WHERE kind = 'changed' AND s.CUSTOMER_ID IS NOT DISTINCT FROM k0 AND t.CUSTOMER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'CUSTOMERS' AS table_name, 'email' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."EMAIL", ' ') AS x, rtrim(t."email", ' ') AS y, coalesce(false, false) AS late FROM customers_kinds, src_customers s, tgt_customers t
    WHERE kind = 'changed' AND s.CUSTOMER_ID IS NOT DISTINCT FROM k0 AND t.CUSTOMER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'CUSTOMERS' AS table_name, 'country_code' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."COUNTRY_CODE", ' ') AS x, rtrim(t."country_code", ' ') AS y, coalesce(false, false) AS late FROM customers_kinds, src_customers s, tgt_customers t
    WHERE kind = 'changed' AND s.CUSTOMER_ID IS NOT DISTINCT FROM k0 AND t.CUSTOMER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'CUSTOMERS' AS table_name, 'segment' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."SEGMENT", ' ') AS x, rtrim(t."segment", ' ') AS y, coalesce(false, false) AS late FROM customers_kinds, src_customers s, tgt_customers t
    WHERE kind = 'changed' AND s.CUSTOMER_ID IS NOT DISTINCT FROM k0 AND t.CUSTOMER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'CUSTOMERS' AS table_name, 'credit_limit' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN abs(x - y) <= 0.01 THEN 'cent' ELSE 'other' END AS cause
  FROM (SELECT s."CREDIT_LIMIT" AS x, t."credit_limit" AS y, coalesce(false, false) AS late FROM customers_kinds, src_customers s, tgt_customers t
    WHERE kind = 'changed' AND s.CUSTOMER_ID IS NOT DISTINCT FROM k0 AND t.CUSTOMER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'CUSTOMERS' AS table_name, 'created_on' AS column_name, CASE WHEN late THEN 'late' WHEN y IS NULL THEN 'lost' WHEN (epoch_ms(x) - epoch_ms(y)) % 3600000 = 0 THEN 'hours' ELSE 'other' END AS cause
  FROM (SELECT date_trunc('millisecond', s."CREATED_ON") AS x, date_trunc('millisecond', t."created_on") AS y, coalesce(false, false) AS late FROM customers_kinds, src_customers s, tgt_customers t
    WHERE kind = 'changed' AND s.CUSTOMER_ID IS NOT DISTINCT FROM k0 AND t.CUSTOMER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
  UNION ALL
  SELECT 'CUSTOMERS' AS table_name, 'notes' AS column_name, CASE WHEN late THEN 'late' WHEN (x IS NULL AND y = '') OR (y IS NULL AND x = '') THEN 'blank' WHEN y IS NULL OR y = '' THEN 'lost'
      WHEN starts_with(x, y) THEN 'truncated' WHEN nfc_normalize(x) = nfc_normalize(y) THEN 'unicode'
      WHEN lower(x) = lower(y) THEN 'case' ELSE 'other' END AS cause
  FROM (SELECT rtrim(s."NOTES", ' ') AS x, rtrim(t."notes", ' ') AS y, coalesce(false, false) AS late FROM customers_kinds, src_customers s, tgt_customers t
    WHERE kind = 'changed' AND s.CUSTOMER_ID IS NOT DISTINCT FROM k0 AND t.CUSTOMER_ID IS NOT DISTINCT FROM k0)
  WHERE x IS DISTINCT FROM y
)
SELECT table_name, column_name, cause, count(*) AS fields FROM fields GROUP BY ALL
