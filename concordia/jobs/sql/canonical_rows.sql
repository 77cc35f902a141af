SELECT order_id, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("customer_id" AS VARCHAR), '∅') || '|' || coalesce(strftime("order_date", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("status", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("total_amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("discount_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("currency", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("ship_note", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("priority_flag" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "updated_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS canonical_row FROM tgt_orders
