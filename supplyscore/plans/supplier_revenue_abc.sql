SELECT seller_id, order_items, revenue, CAST(revenue_rank AS INTEGER) AS revenue_rank, cumulative_share, abc_class FROM period_abc
