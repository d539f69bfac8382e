SELECT CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(cost_c) AS DOUBLE) / 100 AS total_cost,
       CAST(sum(profit_c) AS DOUBLE) / 100 AS gross_profit,
       CAST(sum(profit_c) AS DOUBLE) / nullif(CAST(sum(rev_c) AS DOUBLE), 0) AS gross_margin,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(rev_c) AS DOUBLE) / 100 / count(DISTINCT order_id) AS avg_order_value
FROM (SELECT *, CASE WHEN date_key IS NOT NULL THEN order_date END AS d FROM fact)
GROUP BY 1, 2
