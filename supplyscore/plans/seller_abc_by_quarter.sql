, q AS (
    SELECT CAST(year(i.purchase_date) AS VARCHAR) || '-Q' || CAST(quarter(i.purchase_date) AS VARCHAR) AS quarter, CASE WHEN s.seller_id IS NOT NULL THEN i.seller_id END AS seller_id, count(*) AS order_items, sum(i.price_brl) AS revenue
    FROM fact_order_items i LEFT JOIN seller_ids s ON s.seller_id = i.seller_id
    WHERE i.purchase_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'
    GROUP BY ALL
),
r AS (
    SELECT q.*, sum(coalesce(revenue, 0)) OVER (PARTITION BY quarter ORDER BY coalesce(revenue, 0) DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(coalesce(revenue, 0)) OVER (PARTITION BY quarter) AS total
    FROM q
)
SELECT quarter, seller_id, order_items, revenue,
       CASE WHEN revenue IS NULL OR total = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN revenue IS NULL OR total = 0 THEN NULL WHEN 100 * cum <= 80 * total THEN 'A' WHEN 100 * cum <= 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM r ORDER BY quarter, revenue DESC NULLS LAST, seller_id NULLS LAST
