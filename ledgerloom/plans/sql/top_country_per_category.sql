SELECT category_name, country_code AS top_country_code, CAST(rev AS DOUBLE) / 100 AS country_revenue_usd
FROM (SELECT *, row_number() OVER (PARTITION BY category_name
                                   ORDER BY rev DESC, country_code ASC NULLS LAST) AS rn
      FROM (SELECT k.category_name, c.country_code, sum(f.rev_c) AS rev
            FROM fact f LEFT JOIN cat k ON k.category_key = f.category_key
            LEFT JOIN cust c ON c.customer_key = f.customer_key GROUP BY 1, 2))
WHERE rn = 1
