SELECT 'ORDERS' AS table_name, CAST(count(*) FILTER (WHERE kind='missing') AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE kind='extra') AS BIGINT) AS extra, CAST(count(*) FILTER (WHERE kind='changed') AS BIGINT) AS changed, CAST(count(*) FILTER (WHERE kind='duplicate') AS BIGINT) AS duplicate, CAST(count(*) FILTER (WHERE kind='equal') AS BIGINT) AS equal FROM (SELECT CASE WHEN s.n > 1 OR t.n > 1 THEN 'duplicate' WHEN t.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'extra' WHEN s.d <> t.d THEN 'changed' ELSE 'equal' END AS kind FROM (SELECT "ORDER_ID", count(*) AS n, min(md5(r)) AS d FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("STATUS", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("SHIP_NOTE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("PRIORITY_FLAG" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM src_orders) GROUP BY "ORDER_ID") s FULL OUTER JOIN (SELECT "order_id", count(*) AS n, min(md5(r)) AS d FROM (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("priority_flag" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r FROM tgt_orders) GROUP BY "order_id") t ON s."ORDER_ID" IS NOT DISTINCT FROM t."order_id")
UNION ALL
SELECT 'ORDER_LINES' AS table_name, CAST(count(*) FILTER (WHERE kind='missing') AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE kind='extra') AS BIGINT) AS extra, CAST(count(*) FILTER (WHERE kind='changed') AS BIGINT) AS changed, CAST(count(*) FILTER (WHERE kind='duplicate') AS BIGINT) AS duplicate, CAST(count(*) FILTER (WHERE kind='equal') AS BIGINT) AS equal FROM (SELECT CASE WHEN s.n > 1 OR t.n > 1 THEN 'duplicate' WHEN t.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'extra' WHEN s.d <> t.d THEN 'changed' ELSE 'equal' END AS kind FROM (SELECT "ORDER_ID", "LINE_NO", count(*) AS n, min(md5(r)) AS d FROM (SELECT *, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("LINE_NO" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("PRODUCT_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("QUANTITY" AS VARCHAR), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("UNIT_PRICE" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("TAX_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime("SHIPPED_AT", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("WAREHOUSE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("LINE_COMMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_order_lines) GROUP BY "ORDER_ID", "LINE_NO") s FULL OUTER JOIN (SELECT "order_id", "line_no", count(*) AS n, min(md5(r)) AS d FROM (SELECT *, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("line_no" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("product_code", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("quantity" AS VARCHAR), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("unit_price" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("tax_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime("shipped_at", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("warehouse", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("line_comment", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM tgt_order_lines) GROUP BY "order_id", "line_no") t ON s."ORDER_ID" IS NOT DISTINCT FROM t."order_id" AND s."LINE_NO" IS NOT DISTINCT FROM t."line_no")
UNION ALL
SELECT 'CUSTOMERS' AS table_name, CAST(count(*) FILTER (WHERE kind='missing') AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE kind='extra') AS BIGINT) AS extra, CAST(count(*) FILTER (WHERE kind='changed') AS BIGINT) AS changed, CAST(count(*) FILTER (WHERE kind='duplicate') AS BIGINT) AS duplicate, CAST(count(*) FILTER (WHERE kind='equal') AS BIGINT) AS equal FROM (SELECT CASE WHEN s.n > 1 OR t.n > 1 THEN 'duplicate' WHEN t.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'extra' WHEN s.d <> t.d THEN 'changed' ELSE 'equal' END AS kind FROM (SELECT "CUSTOMER_ID", count(*) AS n, min(md5(r)) AS d FROM (SELECT *, coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("NAME", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("EMAIL", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("COUNTRY_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("SEGMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("CREDIT_LIMIT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime(CAST("CREATED_ON" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("NOTES", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM src_customers) GROUP BY "CUSTOMER_ID") s FULL OUTER JOIN (SELECT "customer_id", count(*) AS n, min(md5(r)) AS d FROM (SELECT *, coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("name", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("email", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("country_code", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("segment", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("credit_limit" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime(CAST("created_on" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("notes", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r FROM tgt_customers) GROUP BY "customer_id") t ON s."CUSTOMER_ID" IS NOT DISTINCT FROM t."customer_id")
