SELECT order_id, coalesce(CAST("order_id" AS VARCHAR), '∅') AS key_text, coalesce(CAST("customer_id" AS VARCHAR), '∅') AS customer_id, coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS order_date, coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS status, coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') AS total_amount, coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') AS discount_rate, coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS currency, coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS ship_note, coalesce(CAST("priority_flag" AS VARCHAR), '∅') AS priority_flag, coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS updated_at FROM tgt_orders
