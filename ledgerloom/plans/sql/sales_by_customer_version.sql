, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at) AS version FROM version),
placed AS (
    SELECT t.customer_id, t.order_id, t.cents, max(v.version) AS version
    FROM trusted t JOIN numbered v ON v.customer_id = t.customer_id
        AND (v.version = 1 OR CAST(v.created_at AS DATE) <= t.order_date)
    WHERE t.reject_reason IS NULL GROUP BY t.line_id, t.customer_id, t.order_id, t.cents)
SELECT v.customer_id, v.version, v.city, v.country_name, v.territory_id, v.credit_limit_usd,
       count(DISTINCT p.order_id) AS orders, CAST(coalesce(sum(p.cents), 0) AS DOUBLE) / 100 AS revenue_usd
FROM numbered v LEFT JOIN placed p ON p.customer_id = v.customer_id AND p.version = v.version
GROUP BY ALL
