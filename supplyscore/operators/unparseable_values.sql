SELECT 'purchase_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(order_purchase_timestamp) AS present_rows, count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN try_cast(replace(substring(order_purchase_timestamp, 1, 19), 'T', ' ') AS TIMESTAMP) END) IS NULL) AS unparseable_rows FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS table_name, 'order_approved_at' AS column_name, count(order_approved_at) AS present_rows, count(*) FILTER (WHERE order_approved_at IS NOT NULL AND (CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN try_cast(replace(substring(order_approved_at, 1, 19), 'T', ' ') AS TIMESTAMP) END) IS NULL) AS unparseable_rows FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(order_delivered_carrier_date) AS present_rows, count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN try_cast(replace(substring(order_delivered_carrier_date, 1, 19), 'T', ' ') AS TIMESTAMP) END) IS NULL) AS unparseable_rows FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(order_delivered_customer_date) AS present_rows, count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN try_cast(replace(substring(order_delivered_customer_date, 1, 19), 'T', ' ') AS TIMESTAMP) END) IS NULL) AS unparseable_rows FROM purchase_orders
UNION ALL SELECT 'purchase_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(order_estimated_delivery_date) AS present_rows, count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND (CASE WHEN regexp_full_match(substring(order_estimated_delivery_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substring(order_estimated_delivery_date, 1, 10) AS DATE) END) IS NULL) AS unparseable_rows FROM purchase_orders
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(order_item_id) AS present_rows, count(*) FILTER (WHERE order_item_id IS NOT NULL AND (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN try_cast(order_item_id AS INTEGER) END) IS NULL) AS unparseable_rows FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(shipping_limit_date) AS present_rows, count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND (CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN try_cast(replace(substring(shipping_limit_date, 1, 19), 'T', ' ') AS TIMESTAMP) END) IS NULL) AS unparseable_rows FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, count(price) AS present_rows, count(*) FILTER (WHERE price IS NOT NULL AND (CASE WHEN regexp_full_match(trim(price), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(price) AS DECIMAL(12, 2)) END) IS NULL) AS unparseable_rows FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(freight_value) AS present_rows, count(*) FILTER (WHERE freight_value IS NOT NULL AND (CASE WHEN regexp_full_match(trim(freight_value), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(freight_value) AS DECIMAL(12, 2)) END) IS NULL) AS unparseable_rows FROM order_items
UNION ALL SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(review_score) AS present_rows, count(*) FILTER (WHERE review_score IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN try_cast(review_score AS INTEGER) END) IS NULL) AS unparseable_rows FROM order_reviews
UNION ALL SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(product_weight_g) AS present_rows, count(*) FILTER (WHERE product_weight_g IS NOT NULL AND (CASE WHEN regexp_full_match(trim(product_weight_g), '[+-]?[0-9]+') THEN try_cast(trim(product_weight_g) AS INTEGER) END) IS NULL) AS unparseable_rows FROM products
