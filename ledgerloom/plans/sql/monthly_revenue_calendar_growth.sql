, m AS (
    SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
           (date_key // 10000) * 12 + (date_key // 100) % 100 AS idx, sum(rev_c) AS rev
    FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.year, a.month, CAST(a.rev AS DOUBLE) / 100 AS total_revenue_usd,
       CAST(p.rev AS DOUBLE) / 100 AS prior_year_revenue_usd,
       CASE WHEN p.rev IS NULL OR p.rev = 0 THEN NULL
            ELSE CAST(sign(a.rev - p.rev) * sign(p.rev) * ((2 * abs(a.rev - p.rev) * 10000 + abs(p.rev))
                      // (2 * abs(p.rev))) AS DOUBLE) / 10000 END AS yoy_growth_pct,
       CAST((SELECT sum(b.rev) FROM m b WHERE b.idx BETWEEN a.idx - 2 AND a.idx) AS DOUBLE) / 100
           AS rolling_3m_revenue_usd
FROM m a LEFT JOIN m p ON p.idx = a.idx - 12
