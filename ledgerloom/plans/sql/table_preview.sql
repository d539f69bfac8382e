SELECT order_id, order_number, order_date, status, created_at
FROM raw_sales_orders ORDER BY order_id, created_at LIMIT 5
