SELECT p.state, count(*) FILTER (WHERE i.handover_on_time = 0) AS late_handovers,
       CAST(count(*) FILTER (WHERE i.handover_on_time = 0) AS DOUBLE) / nullif(sum(count(*) FILTER (WHERE i.handover_on_time = 0)) OVER (), 0) AS share
FROM period_items i LEFT JOIN seller_places p ON p.seller_id = i.seller_id
GROUP BY p.state ORDER BY late_handovers DESC, p.state NULLS LAST
