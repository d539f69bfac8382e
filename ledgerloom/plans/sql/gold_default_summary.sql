, g AS (
    SELECT f.customer_key, f.is_domestic, sum(rev_c) AS rev, count(DISTINCT order_id) AS orders
    FROM fact f GROUP BY 1, 2)
SELECT c.customer_segment, sum(CAST(g.rev AS DOUBLE) / 100) AS sum_total_revenue_usd,
       CAST(sum(g.orders) AS BIGINT) AS sum_total_orders, count(*) AS customers
FROM g LEFT JOIN cust c ON c.customer_key = g.customer_key GROUP BY 1
