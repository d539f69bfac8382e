SELECT c.category_name, CAST(f.date_key // 10000 AS INTEGER) AS year,
       CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(cost_c) AS DOUBLE) / 100 AS total_cost,
       CAST(sum(profit_c) AS DOUBLE) / 100 AS gross_profit,
       CAST(sum(profit_c) AS DOUBLE) / nullif(CAST(sum(rev_c) AS DOUBLE), 0) AS gross_margin,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(rev_c) AS DOUBLE) / 100 / count(DISTINCT order_id) AS avg_order_value
FROM fact f
LEFT JOIN prod p ON p.product_key = f.product_key
LEFT JOIN cat c ON c.category_key = p.category_key
GROUP BY 1, 2
