SELECT 'ORDERS' AS table_name, (SELECT CAST(coalesce(sum(rows_in_chunk),0) AS BIGINT) FROM (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "ORDER_ID" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "ORDER_ID", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_orders))) GROUP BY chunk_id)) AS source_rows, (SELECT CAST(coalesce(sum(rows_in_chunk),0) AS BIGINT) FROM (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "order_id" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "order_id", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM tgt_orders))) GROUP BY chunk_id)) AS target_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT coalesce(s.chunk_id, t.chunk_id) AS chunk_id, s.chunk_sum AS source_sum, t.chunk_sum AS target_sum, s.rows_in_chunk AS source_rows, t.rows_in_chunk AS target_rows FROM (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "ORDER_ID" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "ORDER_ID", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_orders))) GROUP BY chunk_id) s FULL OUTER JOIN (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "order_id" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "order_id", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM tgt_orders))) GROUP BY chunk_id) t ON s.chunk_id = t.chunk_id WHERE s.chunk_sum IS DISTINCT FROM t.chunk_sum OR s.rows_in_chunk IS DISTINCT FROM t.rows_in_chunk)) AS mismatched_chunks, CASE WHEN (SELECT count(*) FROM (SELECT coalesce(s.chunk_id, t.chunk_id) AS chunk_id, s.chunk_sum AS source_sum, t.chunk_sum AS target_sum, s.rows_in_chunk AS source_rows, t.rows_in_chunk AS target_rows FROM (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "ORDER_ID" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "ORDER_ID", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_orders))) GROUP BY chunk_id) s FULL OUTER JOIN (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "order_id" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "order_id", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM tgt_orders))) GROUP BY chunk_id) t ON s.chunk_id = t.chunk_id WHERE s.chunk_sum IS DISTINCT FROM t.chunk_sum OR s.rows_in_chunk IS DISTINCT FROM t.rows_in_chunk)) > 0 OR (SELECT sum(rows_in_chunk) FROM (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "ORDER_ID" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "ORDER_ID", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_orders))) GROUP BY chunk_id)) IS DISTINCT FROM (SELECT sum(rows_in_chunk) FROM (SELECT chunk_id, CAST(sum(row_hash) AS BIGINT) AS chunk_sum, CAST(count(*) AS BIGINT) AS rows_in_chunk FROM (SELECT *, CAST(ntile(100) OVER (ORDER BY "order_id" NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "order_id", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM tgt_orders))) GROUP BY chunk_id)) THEN 'DIFF' ELSE 'MATCH' END AS status
