SELECT c.country_name, CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue
FROM fact f LEFT JOIN cust c ON c.customer_key = f.customer_key GROUP BY 1
