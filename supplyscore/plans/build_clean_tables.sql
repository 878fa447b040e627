SELECT 'clean_orders' AS table_name, count(*) AS rows FROM clean_orders
UNION ALL SELECT 'clean_order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'clean_customers', count(*) FROM clean_customers
UNION ALL SELECT 'clean_sellers', count(*) FROM clean_sellers
UNION ALL SELECT 'clean_products', count(*) FROM clean_products
UNION ALL SELECT 'review_rollup', count(*) FROM review_rollup
