WITH both_sides AS (
  SELECT coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(CAST("LINE_NO" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("PRODUCT_CODE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("QUANTITY" AS VARCHAR), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("UNIT_PRICE" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("TAX_RATE" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime("SHIPPED_AT", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("WAREHOUSE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("LINE_COMMENT", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') AS canonical_row, 1 AS s, 0 AS t FROM src_order_lines
  UNION ALL
  SELECT coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(CAST("line_no" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("product_code", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("quantity" AS VARCHAR), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("unit_price" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(regexp_replace(CAST(CAST(CAST("tax_rate" AS VARCHAR) AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(strftime("shipped_at", '%Y-%m-%dT%H:%M:%S.%g'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("warehouse", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("line_comment", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅'), 0, 1 FROM tgt_order_lines
)
SELECT canonical_row, CAST(sum(s) AS BIGINT) AS source_copies, CAST(sum(t) AS BIGINT) AS target_copies
FROM both_sides GROUP BY canonical_row HAVING sum(s) <> sum(t)
