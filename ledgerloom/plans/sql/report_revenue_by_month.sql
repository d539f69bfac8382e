SELECT CASE WHEN date_key IS NOT NULL
            THEN printf('%04d-%02d', date_key // 10000, (date_key // 100) % 100) END AS year_month,
       CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue
FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST
