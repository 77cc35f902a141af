WITH src_chunks AS (
  SELECT day, chunk_id, CAST(sum(h) AS BIGINT) AS sum, count(*) AS n FROM (
    SELECT day, h, ntile(100) OVER (PARTITION BY day ORDER BY ORDER_ID NULLS LAST, h) AS chunk_id FROM (
      SELECT ORDER_ID, CAST(ORDER_DATE AS DATE) AS day, CAST(xor(CAST('0x' || md5(r)[1:8] AS BIGINT), 2147483648) AS BIGINT) - 2147483648 AS h
      FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("STATUS", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("SHIP_NOTE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("PRIORITY_FLAG" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM src_orders))) GROUP BY day, chunk_id
),
tgt_chunks AS (
  SELECT day, chunk_id, CAST(sum(h) AS BIGINT) AS sum, count(*) AS n FROM (
    SELECT day, h, ntile(100) OVER (PARTITION BY day ORDER BY ORDER_ID NULLS LAST, h) AS chunk_id FROM (
      SELECT ORDER_ID, CAST(ORDER_DATE AS DATE) AS day, CAST(xor(CAST('0x' || md5(r)[1:8] AS BIGINT), 2147483648) AS BIGINT) - 2147483648 AS h
      FROM (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("priority_flag" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM tgt_orders))) GROUP BY day, chunk_id
),
compared AS (
  SELECT coalesce(s.day, t.day) AS partition_date, CAST(coalesce(s.chunk_id, t.chunk_id) AS INTEGER) AS chunk_id,
    s.sum AS source_sum, t.sum AS target_sum, s.n AS source_rows, t.n AS target_rows,
    coalesce(s.sum = t.sum AND s.n = t.n, false) AS matching
  FROM src_chunks s FULL JOIN tgt_chunks t ON s.day IS NOT DISTINCT FROM t.day AND s.chunk_id = t.chunk_id
)
SELECT *, bool_and(matching) OVER (PARTITION BY partition_date) AS accepted FROM compared
