SELECT order_id, status FROM tgt_orders WHERE currency = 'CHF'
