-- Every row of both sides counts once: -1 on the source, 1 on the target.
WITH versions AS (
    SELECT 'ORDERS' AS table_name, -1 AS side,
        coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') AS key_text,
        coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' ||
        coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' ||
        coalesce(strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("STATUS", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST("TOTAL_AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST(CAST("DISCOUNT_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("CURRENCY", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("SHIP_NOTE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(CAST("PRIORITY_FLAG" AS VARCHAR), '∅') || '|' ||
        coalesce(strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r
    FROM src_orders
    UNION ALL
    SELECT 'ORDERS' AS table_name, 1 AS side,
        coalesce(CAST("order_id" AS VARCHAR), '∅') AS key_text,
        coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' ||
        coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' ||
        coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(CAST("priority_flag" AS VARCHAR), '∅') || '|' ||
        coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS r
    FROM tgt_orders
    UNION ALL
    SELECT 'ORDER_LINES' AS table_name, -1 AS side,
        coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("LINE_NO" AS VARCHAR), '∅') AS key_text,
        coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' ||
        coalesce(CAST("LINE_NO" AS VARCHAR), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("PRODUCT_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(CAST("QUANTITY" AS VARCHAR), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST("UNIT_PRICE" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST(CAST("TAX_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(strftime("SHIPPED_AT", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("WAREHOUSE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("LINE_COMMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r
    FROM src_order_lines
    UNION ALL
    SELECT 'ORDER_LINES' AS table_name, 1 AS side,
        coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("line_no" AS VARCHAR), '∅') AS key_text,
        coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' ||
        coalesce(CAST("line_no" AS VARCHAR), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("product_code", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(CAST("quantity" AS VARCHAR), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST("unit_price" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST(CAST("tax_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(strftime("shipped_at", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("warehouse", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("line_comment", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r
    FROM tgt_order_lines
    UNION ALL
    SELECT 'CUSTOMERS' AS table_name, -1 AS side,
        coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') AS key_text,
        coalesce(CAST("CUSTOMER_ID" AS VARCHAR), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("NAME", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("EMAIL", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("COUNTRY_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("SEGMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST("CREDIT_LIMIT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(strftime(CAST("CREATED_ON" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("NOTES", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r
    FROM src_customers
    UNION ALL
    SELECT 'CUSTOMERS' AS table_name, 1 AS side,
        coalesce(CAST("customer_id" AS VARCHAR), '∅') AS key_text,
        coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("name", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("email", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("country_code", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("segment", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' ||
        coalesce(regexp_replace(CAST(CAST("credit_limit" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' ||
        coalesce(strftime(CAST("created_on" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' ||
        coalesce(replace(replace(replace(rtrim("notes", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS r
    FROM tgt_customers
)
SELECT table_name, key_text,
    xor(CAST(concat('0x', substr(md5(r), 1, 8)) AS BIGINT), 2147483648) - 2147483648 AS row_hash,
    CAST(sum(side) AS BIGINT) AS surplus
FROM versions
GROUP BY table_name, key_text, row_hash
HAVING sum(side) <> 0
