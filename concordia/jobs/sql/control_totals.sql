WITH order_values AS (
  SELECT 'src' AS side, CAST(date_trunc('month', o.ORDER_DATE) AS DATE) AS month, rtrim(o.CURRENCY, ' ') AS currency,
    coalesce(l.QUANTITY * CAST(l.UNIT_PRICE AS DECIMAL(28,2)), 0) AS value
  FROM src_order_lines l LEFT JOIN src_orders o ON o.ORDER_ID = l.ORDER_ID
  UNION ALL
  SELECT 'tgt' AS side, CAST(date_trunc('month', o.ORDER_DATE) AS DATE) AS month, rtrim(o.CURRENCY, ' ') AS currency,
    coalesce(l.QUANTITY * CAST(l.UNIT_PRICE AS DECIMAL(28,2)), 0) AS value
  FROM tgt_order_lines l LEFT JOIN tgt_orders o ON o.ORDER_ID = l.ORDER_ID
),
totals AS (
  SELECT month, currency, count(*) FILTER (WHERE side = 'src') AS source_lines, count(*) FILTER (WHERE side = 'tgt') AS target_lines,
    CAST(coalesce(sum(value) FILTER (WHERE side = 'src'), 0) AS DECIMAL(38,2)) AS source_value,
    CAST(coalesce(sum(value) FILTER (WHERE side = 'tgt'), 0) AS DECIMAL(38,2)) AS target_value
  FROM order_values GROUP BY month, currency
)
SELECT *, target_value - source_value AS difference FROM totals
