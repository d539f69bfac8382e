SELECT p.product_name, c.category_name, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(profit_c) AS DOUBLE) / nullif(CAST(sum(rev_c) AS DOUBLE), 0) AS gross_margin
FROM fact f LEFT JOIN prod p ON p.product_key = f.product_key
LEFT JOIN cat c ON c.category_key = p.category_key GROUP BY 1, 2
