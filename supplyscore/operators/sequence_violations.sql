SELECT count(*) FILTER (WHERE delivered_ts < purchase_ts) AS delivered_before_purchase,
       count(*) FILTER (WHERE carrier_ts < approved_ts) AS carrier_before_approval
FROM clean_orders
