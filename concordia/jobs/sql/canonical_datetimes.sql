SELECT ORDER_ID, strftime("ORDER_DATE", '%Y-%m-%dT%H:%M:%S.%g') AS ORDER_DATE, strftime(timezone('UTC', "UPDATED_AT"), '%Y-%m-%dT%H:%M:%S.%g') AS UPDATED_AT FROM src_orders
