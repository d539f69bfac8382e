SELECT customer_id, CAST(rev_c AS DOUBLE) / 100 AS revenue_usd FROM rev
