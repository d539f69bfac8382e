, close AS (
    SELECT DISTINCT date_trunc('month', created_at) AS m FROM raw_sales_order_lines
    UNION SELECT DISTINCT date_trunc('month', created_at) FROM raw_sales_orders
    UNION SELECT DISTINCT date_trunc('month', created_at) FROM raw_exchange_rates),
known AS (
    SELECT c.m, strftime(o.order_date, '%Y-%m') AS year_month, l.extended_price,
           CASE WHEN o.currency_code = 'USD' OR r.exchange_rate IS NULL THEN CAST(1000000 AS HUGEINT)
                ELSE CAST(r.exchange_rate * 1000000 AS HUGEINT) END AS rate_m
    FROM close c
    JOIN raw_sales_order_lines l ON date_trunc('month', l.created_at) <= c.m
    JOIN raw_sales_orders o ON o.order_id = l.order_id AND date_trunc('month', o.created_at) <= c.m
    LEFT JOIN raw_exchange_rates r ON r.rate_date = o.order_date AND r.to_currency = o.currency_code
        AND date_trunc('month', r.created_at) <= c.m),
total AS (
    SELECT year_month, m, count(*) AS lines,
           sum(sign(extended_price) * ((2 * abs(CAST(extended_price * 100 AS HUGEINT)) * 1000000 + rate_m) // (2 * rate_m))) AS cents
    FROM known GROUP BY 1, 2),
step AS (
    SELECT *, coalesce(lag(cents) OVER w, 0) AS cents_before, coalesce(lag(lines) OVER w, 0) AS lines_before
    FROM total WINDOW w AS (PARTITION BY year_month ORDER BY m))
SELECT year_month, strftime(m, '%Y-%m') AS close_month, CAST(cents AS DOUBLE) / 100 AS revenue_usd, lines,
       CAST(cents - cents_before AS DOUBLE) / 100 AS change_usd
FROM step WHERE cents <> cents_before OR lines <> lines_before
