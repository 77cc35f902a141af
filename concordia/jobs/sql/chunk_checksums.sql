SELECT 'source' AS side, 'APP' AS schema_name, 'ORDERS' AS table_name, chunk_id, chunk_sum, rows_in_chunk FROM (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "ORDER_ID" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "ORDER_ID", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("STATUS", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("SHIP_NOTE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("PRIORITY_FLAG" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM src_orders))) GROUP BY chunk_id)
UNION ALL
SELECT 'target', 'APP', 'ORDERS', chunk_id, chunk_sum, rows_in_chunk FROM (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "order_id" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "order_id", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("priority_flag" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM tgt_orders))) GROUP BY chunk_id)
