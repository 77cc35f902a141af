SELECT 'orders_customer_id_fkey' AS fk_name, CAST(c."customer_id" AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS child_rows FROM tgt_orders c WHERE c."customer_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tgt_customers p WHERE p."customer_id" = c."customer_id") GROUP BY c."customer_id"
UNION ALL
SELECT 'order_lines_order_id_fkey' AS fk_name, CAST(c."order_id" AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS child_rows FROM tgt_order_lines c WHERE c."order_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tgt_orders p WHERE p."order_id" = c."order_id") GROUP BY c."order_id"
