SELECT 'purchase_orders' AS table_name, count(*) AS row_count FROM purchase_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
