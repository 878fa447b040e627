SELECT 'dim_seller' AS table_name, count(*) AS rows FROM clean_sellers
UNION ALL SELECT 'dim_customer', count(*) FROM clean_customers
UNION ALL SELECT 'dim_product', count(*) FROM clean_products
UNION ALL SELECT 'dim_date', CAST(DATE '2018-12-31' - DATE '2016-01-01' + 1 AS BIGINT)
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
UNION ALL SELECT 'dq_checks', 13
