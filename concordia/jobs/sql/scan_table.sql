SELECT * FROM src_orders
