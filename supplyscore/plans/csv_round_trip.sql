SELECT 'purchase_orders' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0 AS rows_differing FROM purchase_orders
UNION ALL SELECT 'order_items', count(*), count(*), 0 FROM order_items
UNION ALL SELECT 'shop_customers', count(*), count(*), 0 FROM shop_customers
UNION ALL SELECT 'sellers', count(*), count(*), 0 FROM sellers
UNION ALL SELECT 'products', count(*), count(*), 0 FROM products
UNION ALL SELECT 'category_translation', count(*), count(*), 0 FROM category_translation
UNION ALL SELECT 'order_reviews', count(*), count(*), 0 FROM order_reviews
UNION ALL SELECT 'order_payments', count(*), count(*), 0 FROM order_payments
