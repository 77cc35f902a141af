WITH sent AS (SELECT *, CAST(PAYMENT_ID AS VARCHAR) AS no, coalesce(CAST("ORDER_ID" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("PAYER_NO", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("METHOD", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("AMOUNT" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("REFERENCE", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(CAST("PREVIOUS_ID" AS VARCHAR), '∅') || '|' || coalesce(strftime(timezone('UTC', "COMMITTED_AT"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS content FROM src_payments),
stored AS (SELECT *, rtrim(payment_no, ' ') AS no, coalesce(CAST("order_id" AS VARCHAR), '∅') || '|' || coalesce(replace(replace(replace(rtrim("payer_no", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("method", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(regexp_replace(CAST(CAST("amount" AS DECIMAL(38,9)) AS VARCHAR), '\.?0+$', ''), '∅') || '|' || coalesce(replace(replace(replace(rtrim("reference", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(replace(replace(replace(rtrim("previous_no", ' '), '\', '\\'), '|', '\|'), '∅', '\∅'), '∅') || '|' || coalesce(strftime(timezone('UTC', "committed_at"), '%Y-%m-%dT%H:%M:%S.%g'), '∅') AS content FROM tgt_payments),
lost AS (
  SELECT *, row_number() OVER (PARTITION BY content ORDER BY PAYMENT_ID) AS place
  FROM sent WHERE no NOT IN (SELECT no FROM stored WHERE no IS NOT NULL)
),
stray AS (
  SELECT *, row_number() OVER (PARTITION BY content ORDER BY entry_id) AS place
  FROM stored WHERE no IS NULL OR no NOT IN (SELECT no FROM sent)
)
SELECT PAYMENT_ID, entry_id, payment_no,
  (SELECT count(*) FROM tgt_payments t WHERE rtrim(t.previous_no, ' ') = lost.no) AS old_links
FROM lost JOIN stray USING (content, place)
