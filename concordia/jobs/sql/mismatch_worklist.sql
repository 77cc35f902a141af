WITH src_orders_rows AS (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("STATUS", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("SHIP_NOTE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("PRIORITY_FLAG" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM src_orders),
tgt_orders_rows AS (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("priority_flag" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM tgt_orders),
orders_kinds AS (
  SELECT CASE WHEN s.n IS NULL THEN t.k0 ELSE s.k0 END AS k0, coalesce(s.n, 0) AS s, coalesce(t.n, 0) AS t,
    CASE WHEN s.n > 1 OR t.n > 1 THEN 'duplicate' WHEN t.n IS NULL THEN 'missing'
         WHEN s.n IS NULL THEN 'extra' WHEN s.r <> t.r THEN 'changed' END AS kind
  FROM (SELECT ORDER_ID AS k0, count(*) AS n, min(r) AS r FROM src_orders_rows GROUP BY ALL) s
  FULL JOIN (SELECT ORDER_ID AS k0, count(*) AS n, min(r) AS r FROM tgt_orders_rows GROUP BY ALL) t ON s.k0 IS NOT DISTINCT FROM t.k0
),
orders_ranked AS (
  SELECT {'k0': ORDER_ID} AS k, row_number() OVER (ORDER BY ORDER_ID NULLS LAST) - 1 AS place, count(*) OVER () AS total,
    CAST(ceil(count(*) OVER () / 500.0) AS BIGINT) AS n FROM src_orders
),
orders_bounds AS (
  SELECT chunk_id, max(k) AS bound FROM (
    SELECT k, CASE WHEN place < (total % n) * (total // n + 1) THEN place // (total // n + 1)
                   ELSE (total % n) + (place - (total % n) * (total // n + 1)) // (total // n) END + 1 AS chunk_id
    FROM orders_ranked) GROUP BY chunk_id
),
orders_placed AS (
  SELECT {'k0': k0} AS k, s, t, kind,
    coalesce((SELECT min(chunk_id) FROM orders_bounds WHERE bound >= {'k0': k0}), (SELECT max(chunk_id) FROM orders_bounds), 1) AS chunk_id
  FROM orders_kinds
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
order_lines_ranked AS (
  SELECT {'k0': ORDER_ID, 'k1': LINE_NO} AS k, row_number() OVER (ORDER BY ORDER_ID NULLS LAST, LINE_NO NULLS LAST) - 1 AS place, count(*) OVER () AS total,
    CAST(ceil(count(*) OVER () / 500.0) AS BIGINT) AS n FROM src_order_lines
),
order_lines_bounds AS (
  SELECT chunk_id, max(k) AS bound FROM (
    SELECT k, CASE WHEN place < (total % n) * (total // n + 1) THEN place // (total // n + 1)
                   ELSE (total % n) + (place - (total % n) * (total // n + 1)) // (total // n) END + 1 AS chunk_id
    FROM order_lines_ranked) GROUP BY chunk_id
),
order_lines_placed AS (
  SELECT {'k0': k0, 'k1': k1} AS k, s, t, kind,
    coalesce((SELECT min(chunk_id) FROM order_lines_bounds WHERE bound >= {'k0': k0, 'k1': k1}), (SELECT max(chunk_id) FROM order_lines_bounds), 1) AS chunk_id
  FROM order_lines_kinds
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
customers_ranked AS (
  SELECT {'k0': CUSTOMER_ID} AS k, row_number() OVER (ORDER BY CUSTOMER_ID NULLS LAST) - 1 AS place, count(*) OVER () AS total,
    CAST(ceil(count(*) OVER () / 500.0) AS BIGINT) AS n FROM src_customers
),
customers_bounds AS (
  SELECT chunk_id, max(k) AS bound FROM (
    SELECT k, CASE WHEN place < (total % n) * (total // n + 1) THEN place // (total // n + 1)
                   ELSE (total % n) + (place - (total % n) * (total // n + 1)) // (total // n) END + 1 AS chunk_id
    FROM customers_ranked) GROUP BY chunk_id
),
customers_placed AS (
  SELECT {'k0': k0} AS k, s, t, kind,
    coalesce((SELECT min(chunk_id) FROM customers_bounds WHERE bound >= {'k0': k0}), (SELECT max(chunk_id) FROM customers_bounds), 1) AS chunk_id
  FROM customers_kinds
)
SELECT 'ORDERS' AS table_name, CAST(chunk_id AS INTEGER) AS chunk_id, coalesce(CAST(min(k).k0 AS VARCHAR), '∅') AS low_key, coalesce(CAST(max(k).k0 AS VARCHAR), '∅') AS high_key,
  CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(t) AS BIGINT) AS target_rows,
  count(*) FILTER (WHERE kind = 'missing') AS missing, count(*) FILTER (WHERE kind = 'extra') AS extra,
  count(*) FILTER (WHERE kind = 'changed') AS changed, count(*) FILTER (WHERE kind = 'duplicate') AS duplicate
FROM orders_placed GROUP BY chunk_id HAVING count(kind) > 0
UNION ALL
SELECT 'ORDER_LINES' AS table_name, CAST(chunk_id AS INTEGER) AS chunk_id, coalesce(CAST(min(k).k0 AS VARCHAR), '∅') || '|' || coalesce(CAST(min(k).k1 AS VARCHAR), '∅') AS low_key, coalesce(CAST(max(k).k0 AS VARCHAR), '∅') || '|' || coalesce(CAST(max(k).k1 AS VARCHAR), '∅') AS high_key,
  CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(t) AS BIGINT) AS target_rows,
  count(*) FILTER (WHERE kind = 'missing') AS missing, count(*) FILTER (WHERE kind = 'extra') AS extra,
  count(*) FILTER (WHERE kind = 'changed') AS changed, count(*) FILTER (WHERE kind = 'duplicate') AS duplicate
FROM order_lines_placed GROUP BY chunk_id HAVING count(kind) > 0
UNION ALL
SELECT 'CUSTOMERS' AS table_name, CAST(chunk_id AS INTEGER) AS chunk_id, coalesce(CAST(min(k).k0 AS VARCHAR), '∅') AS low_key, coalesce(CAST(max(k).k0 AS VARCHAR), '∅') AS high_key,
  CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(t) AS BIGINT) AS target_rows,
  count(*) FILTER (WHERE kind = 'missing') AS missing, count(*) FILTER (WHERE kind = 'extra') AS extra,
  count(*) FILTER (WHERE kind = 'changed') AS changed, count(*) FILTER (WHERE kind = 'duplicate') AS duplicate
FROM customers_placed GROUP BY chunk_id HAVING count(kind) > 0
