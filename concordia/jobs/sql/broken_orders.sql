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
line_kinds AS (
  SELECT k0, count(*) FILTER (WHERE kind = 'missing') AS missing, count(*) FILTER (WHERE kind = 'extra') AS extra,
    count(*) FILTER (WHERE kind = 'changed') AS changed, count(*) FILTER (WHERE kind = 'duplicate') AS duplicate
  FROM order_lines_kinds GROUP BY k0
),
every_order AS (
  SELECT ORDER_ID AS k FROM src_orders UNION SELECT order_id FROM tgt_orders
  UNION SELECT ORDER_ID FROM src_order_lines UNION SELECT order_id FROM tgt_order_lines
)
SELECT k AS ORDER_ID, o.kind AS order_kind, coalesce(missing, 0) AS missing_lines, coalesce(extra, 0) AS extra_lines,
  coalesce(changed, 0) AS changed_lines, coalesce(duplicate, 0) AS duplicate_lines, c.kind AS customer_kind
FROM every_order
LEFT JOIN orders_kinds o ON o.k0 = k
LEFT JOIN line_kinds l ON l.k0 = k
LEFT JOIN src_orders h ON h.ORDER_ID = k
LEFT JOIN customers_kinds c ON c.k0 = h.CUSTOMER_ID
WHERE o.kind IS NOT NULL OR c.kind IS NOT NULL OR missing + extra + changed + duplicate > 0
