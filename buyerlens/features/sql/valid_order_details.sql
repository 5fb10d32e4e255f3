SELECT * FROM resolve_customer WHERE order_status <> 'canceled' AND order_status <> 'unavailable'
