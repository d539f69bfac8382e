, g AS (
    SELECT f.year,
           CASE WHEN date_key IS NOT NULL THEN CAST((date_key // 100) % 100 AS INTEGER) END AS month,
           CASE WHEN date_key IS NOT NULL
                THEN printf('%04d-%02d', date_key // 10000, (date_key // 100) % 100) END AS year_month,
           sum(rev_c) AS rev
    FROM fact f GROUP BY 1, 2, 3),
w AS (SELECT *, lag(rev, 12) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS prior FROM g)
SELECT year_month, CAST(rev AS DOUBLE) / 100 AS total_revenue_usd,
       CASE WHEN prior IS NULL OR prior = 0 THEN NULL
            ELSE CAST(sign(rev - prior) * sign(prior) * ((2 * abs(rev - prior) * 10000 + abs(prior))
                      // (2 * abs(prior))) AS DOUBLE) / 10000 END AS yoy_growth_pct
FROM w ORDER BY year_month NULLS FIRST
