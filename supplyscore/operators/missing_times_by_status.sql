SELECT order_status,
       count(*) FILTER (WHERE order_approved_at IS NULL) AS missing_approved,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing_carrier,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_customer
FROM purchase_orders GROUP BY order_status
