SELECT CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(profit_c) AS DOUBLE) / 100 AS gross_profit,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(profit_c) AS DOUBLE) / nullif(CAST(sum(rev_c) AS DOUBLE), 0) AS gross_margin
FROM fact
