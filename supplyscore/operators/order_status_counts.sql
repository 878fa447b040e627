SELECT order_status, count(*) AS orders FROM purchase_orders GROUP BY order_status ORDER BY orders DESC, order_status NULLS LAST
