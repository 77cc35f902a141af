SELECT 'FK_ORDERS_CUSTOMER' AS fk_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM src_orders c WHERE c."CUSTOMER_ID" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_customers p WHERE p."CUSTOMER_ID" = c."CUSTOMER_ID")
UNION ALL
SELECT 'FK_LINES_ORDER' AS fk_name, CAST(count(*) AS BIGINT) AS orphan_rows FROM src_order_lines c WHERE c."ORDER_ID" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders p WHERE p."ORDER_ID" = c."ORDER_ID")
