SELECT line_id, order_id, product_id, quantity, extended_price
FROM raw_sales_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM raw_sales_orders o WHERE o.order_id = l.order_id)
