SELECT l.line_id, l.order_id, l.product_id, o.currency_code, l.unit_price,
       CAST(round(p.list_price_usd * CASE WHEN o.currency_code = 'USD' OR r.exchange_rate IS NULL
                                          THEN 1 ELSE r.exchange_rate END, 2) AS DECIMAL(18, 2))
           AS expected_unit_price,
       l.unit_price = CAST(round(p.list_price_usd * CASE WHEN o.currency_code = 'USD'
                                   OR r.exchange_rate IS NULL THEN 1 ELSE r.exchange_rate END, 2)
                           AS DECIMAL(18, 2)) AS matches
FROM raw_sales_order_lines l
JOIN raw_sales_orders o ON o.order_id = l.order_id
JOIN raw_products p ON p.product_id = l.product_id
LEFT JOIN raw_exchange_rates r ON r.rate_date = o.order_date AND r.to_currency = o.currency_code
