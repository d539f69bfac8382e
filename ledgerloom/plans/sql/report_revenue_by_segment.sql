SELECT customer_segment, CAST(rev AS DOUBLE) / 100 AS total_revenue,
       CAST((2 * rev * 10000 + total) // (2 * total) AS DOUBLE) / 10000 AS pct_of_total
FROM (SELECT c.customer_segment, sum(f.rev_c) AS rev, sum(sum(f.rev_c)) OVER () AS total
      FROM fact f LEFT JOIN cust c ON c.customer_key = f.customer_key GROUP BY 1)
