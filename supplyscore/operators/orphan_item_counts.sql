SELECT count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)) AS items_without_seller,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)) AS items_without_product
FROM order_items i
