SELECT 'purchase_orders.order_id' AS key_column, count(*) - count(DISTINCT order_id) AS duplicates FROM purchase_orders
UNION ALL SELECT 'order_reviews.review_id', count(*) - count(DISTINCT review_id) FROM order_reviews
UNION ALL SELECT 'sellers.seller_id', count(*) - count(DISTINCT seller_id) FROM sellers
