, reported AS (SELECT line_id, sum(rev_c) AS cents FROM fact GROUP BY 1),
spelled AS (SELECT order_id, max(currency_code) AS written, count(*) AS copies FROM raw_sales_orders GROUP BY 1),
sized AS (
    SELECT t.*, coalesce(r.cents, 0) AS reported_c, coalesce(t.cents, 0) AS trusted_c, s.written, s.copies AS order_copies,
           (SELECT count(*) FROM raw_sales_order_lines l WHERE l.line_id = t.line_id) AS line_copies,
           (SELECT count(*) FROM raw_customers c WHERE c.customer_id = t.customer_id) AS customer_copies,
           (SELECT count(*) FROM raw_products p WHERE p.product_id = t.product_id) AS product_copies,
           (SELECT count(*) FROM raw_exchange_rates x WHERE upper(trim(x.to_currency)) = t.currency_code
                AND x.rate_date = t.order_date) AS rates
    FROM trusted t LEFT JOIN reported r ON r.line_id = t.line_id LEFT JOIN spelled s ON s.order_id = t.order_id)
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CASE WHEN reject_reason IS NOT NULL THEN reject_reason WHEN reported_c = trusted_c THEN 'none'
            WHEN line_copies > 1 THEN 'repeated line' WHEN order_copies > 1 THEN 'repeated order'
            WHEN customer_copies > 1 THEN 'repeated customer' WHEN product_copies > 1 THEN 'repeated product'
            WHEN written <> currency_code THEN 'code spelling' WHEN rates = 0 THEN 'missing rate'
            ELSE 'second rate' END AS cause,
       count(*) AS lines, CAST(sum(reported_c) AS DOUBLE) / 100 AS reported_usd, CAST(sum(trusted_c) AS DOUBLE) / 100 AS trusted_usd,
       CAST(sum(reported_c - trusted_c) AS DOUBLE) / 100 AS difference_usd
FROM sized GROUP BY 1, 2
