SELECT * EXCLUDE (paid), paid::DOUBLE AS order_value FROM valued_orders
