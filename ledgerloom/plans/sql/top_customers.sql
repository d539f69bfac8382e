SELECT CAST(row_number() OVER (ORDER BY rev DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, company_name, CAST(rev AS DOUBLE) / 100 AS total_revenue_usd
FROM (SELECT c.customer_id, sum(f.rev_c) AS rev, arg_max(c.company_name, c.customer_key) AS company_name
      FROM fact f JOIN cust c ON c.customer_key = f.customer_key GROUP BY 1)
ORDER BY rev DESC, customer_id LIMIT 10
