SELECT c.currency_code,
       CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(cost_c) AS DOUBLE) / 100 AS total_cost,
       CAST(sum(profit_c) AS DOUBLE) / 100 AS gross_profit,
       CAST(sum(profit_c) AS DOUBLE) / nullif(CAST(sum(rev_c) AS DOUBLE), 0) AS gross_margin,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(rev_c) AS DOUBLE) / 100 / count(DISTINCT order_id) AS avg_order_value,
       CAST(sum(local_c) AS DOUBLE) / 100 AS local_revenue
FROM fact f LEFT JOIN cur c ON c.currency_key = f.currency_key
GROUP BY 1
