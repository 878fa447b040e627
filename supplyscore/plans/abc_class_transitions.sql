, c_from AS (
    SELECT seller_id,
           CASE WHEN revenue IS NULL OR total = 0 THEN NULL WHEN 100 * cum <= 80 * total THEN 'A' WHEN 100 * cum <= 95 * total THEN 'B' ELSE 'C' END AS cls
    FROM (SELECT m.*, sum(coalesce(revenue, 0)) OVER (ORDER BY coalesce(revenue, 0) DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                 sum(coalesce(revenue, 0)) OVER () AS total
          FROM (
    SELECT CASE WHEN s.seller_id IS NOT NULL THEN i.seller_id END AS seller_id, count(*) AS order_items, sum(i.price_brl) AS revenue
    FROM fact_order_items i LEFT JOIN seller_ids s ON s.seller_id = i.seller_id
    WHERE i.purchase_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-31'
    GROUP BY ALL) m)
),
c_to AS (
    SELECT seller_id,
           CASE WHEN revenue IS NULL OR total = 0 THEN NULL WHEN 100 * cum <= 80 * total THEN 'A' WHEN 100 * cum <= 95 * total THEN 'B' ELSE 'C' END AS cls
    FROM (SELECT m.*, sum(coalesce(revenue, 0)) OVER (ORDER BY coalesce(revenue, 0) DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                 sum(coalesce(revenue, 0)) OVER () AS total
          FROM (
    SELECT CASE WHEN s.seller_id IS NOT NULL THEN i.seller_id END AS seller_id, count(*) AS order_items, sum(i.price_brl) AS revenue
    FROM fact_order_items i LEFT JOIN seller_ids s ON s.seller_id = i.seller_id
    WHERE i.purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-08-31'
    GROUP BY ALL) m)
)
SELECT f.cls AS class_from, t.cls AS class_to, count(*) AS sellers
FROM c_from f FULL OUTER JOIN c_to t ON f.seller_id IS NOT DISTINCT FROM t.seller_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
