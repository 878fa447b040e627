SELECT * FROM clean_order_items
