SELECT t.territory_name, CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue
FROM fact f LEFT JOIN terr t ON t.territory_key = f.territory_key GROUP BY 1
