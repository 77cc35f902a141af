WITH src_orders_rows AS (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("STATUS", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("SHIP_NOTE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("PRIORITY_FLAG" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM src_orders),
tgt_orders_rows AS (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("priority_flag" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM tgt_orders),
orders_kinds AS (
  SELECT CASE WHEN s.n IS NULL THEN t.k0 ELSE s.k0 END AS k0, coalesce(s.n, 0) AS s, coalesce(t.n, 0) AS t,
    CASE WHEN s.n > 1 OR t.n > 1 THEN 'duplicate' WHEN t.n IS NULL THEN 'missing'
         WHEN s.n IS NULL THEN 'extra' WHEN s.r <> t.r THEN 'changed' END AS kind
  FROM (SELECT ORDER_ID AS k0, count(*) AS n, min(r) AS r FROM src_orders_rows GROUP BY ALL) s
  FULL JOIN (SELECT ORDER_ID AS k0, count(*) AS n, min(r) AS r FROM tgt_orders_rows GROUP BY ALL) t ON s.k0 IS NOT DISTINCT FROM t.k0
)
SELECT k0 AS order_id, CASE WHEN s = 0 THEN 'delete' WHEN t = 0 THEN 'insert' ELSE 'replace' END AS action,
  CUSTOMER_ID AS customer_id, ORDER_DATE AS order_date, rtrim(STATUS, ' ') AS status,
  CAST(TOTAL_AMOUNT AS DECIMAL(14,4)) AS total_amount, DISCOUNT_RATE AS discount_rate, CURRENCY AS currency,
  SHIP_NOTE AS ship_note, PRIORITY_FLAG AS priority_flag, UPDATED_AT AS updated_at
FROM orders_kinds LEFT JOIN src_orders ON ORDER_ID = k0
WHERE kind IS NOT NULL
