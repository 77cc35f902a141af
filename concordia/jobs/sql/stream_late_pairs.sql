WITH clock AS (
    SELECT greatest((SELECT max("COMMITTED_AT") FROM src_payments), (SELECT max(arrived_at) FROM tgt_payments)) AS latest
),
copies AS (
    SELECT rtrim(payment_no, ' ') AS id, min(arrived_at) AS arrived_at FROM tgt_payments GROUP BY 1
),
payments AS (
    SELECT "PAYMENT_ID", min("COMMITTED_AT") AS committed_at FROM src_payments WHERE "PAYMENT_ID" IS NOT NULL GROUP BY 1
)
SELECT "PAYMENT_ID", committed_at, arrived_at, CASE WHEN arrived_at IS NULL THEN 'missing' ELSE 'late' END AS status
FROM payments LEFT JOIN copies ON copies.id = CAST("PAYMENT_ID" AS VARCHAR), clock
WHERE arrived_at > committed_at + INTERVAL 1 HOUR
    OR (arrived_at IS NULL AND committed_at + INTERVAL 1 HOUR < latest)
