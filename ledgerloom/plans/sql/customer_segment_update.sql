, early_rated AS (
    SELECT o.order_id, o.customer_id,
           CASE WHEN o.currency_code = 'USD' OR r.exchange_rate IS NULL THEN CAST(1000000 AS HUGEINT)
                ELSE CAST(r.exchange_rate * 1000000 AS HUGEINT) END AS rate_m
    FROM (SELECT * FROM raw_sales_orders WHERE created_at < TIMESTAMP '2024-07-01') o
    LEFT JOIN (SELECT * FROM raw_exchange_rates WHERE created_at < TIMESTAMP '2024-07-01') r
        ON r.rate_date = o.order_date AND r.to_currency = o.currency_code),
early AS (
    SELECT customer_id, sum(sign(extended_price) * ((2 * abs(CAST(extended_price * 100 AS HUGEINT)) * 1000000
        + coalesce(rate_m, 1000000)) // (2 * coalesce(rate_m, 1000000)))) AS rev_c
    FROM (SELECT * FROM raw_sales_order_lines WHERE created_at < TIMESTAMP '2024-07-01') l
    LEFT JOIN early_rated o ON o.order_id = l.order_id GROUP BY 1),
place AS (
    SELECT *, row_number() OVER (PARTITION BY load ORDER BY rev_c) AS rn, count(*) OVER (PARTITION BY load) AS n
    FROM (SELECT 'before' AS load, * FROM early UNION ALL SELECT 'after', * FROM rev)),
level AS (
    SELECT load, max(CASE WHEN rn = (6 * n + 9) // 10 THEN rev_c END) AS p60,
           max(CASE WHEN rn = (9 * n + 9) // 10 THEN rev_c END) AS p90
    FROM place GROUP BY 1),
named AS (
    SELECT p.load, customer_id, CAST(rev_c AS DOUBLE) / 100 AS usd,
           CASE WHEN rev_c >= p90 THEN 'Enterprise' WHEN rev_c >= p60 THEN 'Mid-Market' ELSE 'SMB' END AS segment
    FROM place p JOIN level l ON l.load = p.load)
SELECT customer_id, max(usd) FILTER (WHERE load = 'before') AS revenue_before_usd,
       max(usd) FILTER (WHERE load = 'after') AS revenue_after_usd,
       max(segment) FILTER (WHERE load = 'before') AS segment_before,
       max(segment) FILTER (WHERE load = 'after') AS segment_after
FROM named GROUP BY 1
