SELECT * FROM clean_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
