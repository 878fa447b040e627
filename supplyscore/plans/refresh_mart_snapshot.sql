SELECT 'dim_customer' AS table_name, CAST(NULL AS INTEGER) AS purchase_year, count(*) AS rows FROM clean_customers
UNION ALL SELECT 'dim_date', NULL, CAST(DATE '2018-12-31' - DATE '2016-01-01' + 1 AS BIGINT)
UNION ALL SELECT 'dim_product', NULL, count(*) FROM clean_products
UNION ALL SELECT 'dim_seller', NULL, count(*) FROM clean_sellers
UNION ALL SELECT 'dq_checks', NULL, 13
UNION ALL SELECT 'fact_order_items', CAST(year(purchase_date) AS INTEGER), count(*) FROM fact_order_items GROUP BY 2
UNION ALL SELECT 'fact_orders', CAST(year(purchase_date) AS INTEGER), count(*) FROM fact_orders GROUP BY 2
