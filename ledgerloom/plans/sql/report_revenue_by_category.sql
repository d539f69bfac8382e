SELECT c.category_name, CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue
FROM fact f LEFT JOIN prod p ON p.product_key = f.product_key
LEFT JOIN cat c ON c.category_key = p.category_key GROUP BY 1
