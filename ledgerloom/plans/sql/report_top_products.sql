SELECT p.product_name, CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue
FROM fact f LEFT JOIN prod p ON p.product_key = f.product_key
GROUP BY 1 ORDER BY sum(rev_c) DESC, 1 ASC NULLS LAST LIMIT 15
