SELECT order_id, line_no, CAST(count(*) AS BIGINT) AS rows FROM tgt_order_lines GROUP BY order_id, line_no HAVING count(*) > 1
