, t AS (SELECT sum(price_brl) AS total_revenue, count(*) FILTER (WHERE handover_on_time = 0) AS total_late FROM period_items)
SELECT a.seller_id, a.abc_class, a.revenue, a.late_handovers,
       CAST(a.revenue AS DOUBLE) / nullif(CAST(t.total_revenue AS DOUBLE), 0) AS revenue_share,
       CAST(a.late_handovers AS DOUBLE) / nullif(t.total_late, 0) AS late_handover_share
FROM period_abc a, t
WHERE a.seller_id IS NOT NULL AND a.order_items >= 20 AND a.otd_status = 3 AND a.abc_class IN ('A')
ORDER BY a.revenue DESC NULLS LAST, a.seller_id
