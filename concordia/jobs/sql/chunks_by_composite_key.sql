SELECT ORDER_ID, LINE_NO, CAST(ntile(100) OVER (ORDER BY ORDER_ID NULLS LAST, LINE_NO NULLS LAST, row_hash) AS INTEGER) AS chunk_id FROM (SELECT "ORDER_ID", "LINE_NO", xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("LINE_NO" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("PRODUCT_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("QUANTITY" AS VARCHAR), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("UNIT_PRICE" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("TAX_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime("SHIPPED_AT", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("WAREHOUSE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("LINE_COMMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_order_lines))
