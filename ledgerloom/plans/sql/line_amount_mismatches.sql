SELECT line_id, order_id, quantity, unit_price, discount_pct, extended_price, expected_price,
       extended_price - expected_price AS difference
FROM (SELECT *, CAST(round(quantity * unit_price * (1 - discount_pct), 2) AS DECIMAL(18, 2))
                AS expected_price FROM raw_sales_order_lines)
WHERE expected_price IS NULL OR expected_price <> extended_price
