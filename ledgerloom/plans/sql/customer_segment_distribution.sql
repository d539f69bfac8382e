SELECT customer_segment, count(*) AS customers FROM cust GROUP BY 1 ORDER BY 1 NULLS FIRST
