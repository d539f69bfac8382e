SELECT CASE WHEN grouping(y.year) = 0 AND grouping(t.territory_name) = 0 THEN 'year,territory_name'
            WHEN grouping(y.year) = 0 THEN 'year' WHEN grouping(t.territory_name) = 0 THEN 'territory_name'
            ELSE 'total' END AS grain,
       y.year, t.territory_name,
       CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(cost_c) AS DOUBLE) / 100 AS total_cost,
       CAST(sum(profit_c) AS DOUBLE) / 100 AS gross_profit,
       CAST(sum(profit_c) AS DOUBLE) / nullif(CAST(sum(rev_c) AS DOUBLE), 0) AS gross_margin,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(rev_c) AS DOUBLE) / 100 / count(DISTINCT order_id) AS avg_order_value
FROM (SELECT * EXCLUDE (year), CAST(date_key // 10000 AS INTEGER) AS year FROM fact) y
LEFT JOIN terr t ON t.territory_key = y.territory_key
GROUP BY GROUPING SETS ((y.year, t.territory_name), (y.year), (t.territory_name), ())
