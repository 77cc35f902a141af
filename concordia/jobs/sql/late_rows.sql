SELECT ORDER_ID, CASE WHEN ORDER_DATE >= TIMESTAMP '2024-07-01 00:00:00' THEN 'inserted' ELSE 'updated' END AS reason FROM src_orders WHERE ORDER_DATE >= TIMESTAMP '2024-07-01 00:00:00' OR UPDATED_AT >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
