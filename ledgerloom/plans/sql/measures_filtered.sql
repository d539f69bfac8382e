SELECT t.territory_name,
       CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(cost_c) AS DOUBLE) / 100 AS total_cost,
       CAST(sum(profit_c) AS DOUBLE) / 100 AS gross_profit,
       CAST(sum(profit_c) AS DOUBLE) / nullif(CAST(sum(rev_c) AS DOUBLE), 0) AS gross_margin,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(rev_c) AS DOUBLE) / 100 / count(DISTINCT order_id) AS avg_order_value
FROM fact f
JOIN cust c ON c.customer_key = f.customer_key
LEFT JOIN terr t ON t.territory_key = f.territory_key
WHERE c.customer_segment IN ('Enterprise', 'Mid-Market') AND f.date_key // 10000 IN (2023, 2024)
GROUP BY 1
