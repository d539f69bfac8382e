SELECT CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(rev_c) AS DOUBLE) / 100 / count(DISTINCT order_id) AS avg_order_value
FROM fact
