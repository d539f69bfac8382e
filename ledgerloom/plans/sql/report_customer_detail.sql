SELECT c.company_name, c.customer_segment, c.country_name,
       CAST(sum(rev_c) AS DOUBLE) / 100 AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM fact f LEFT JOIN cust c ON c.customer_key = f.customer_key GROUP BY 1, 2, 3
