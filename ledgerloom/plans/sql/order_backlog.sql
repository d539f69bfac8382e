, month AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
order_dates AS (SELECT DISTINCT order_id, required_date, shipped_date FROM raw_sales_orders),
open_line AS (
    SELECT m.month_end, p.category_id, t.order_id, t.cents, d.required_date < m.month_end AS overdue
    FROM trusted t JOIN order_dates d ON d.order_id = t.order_id
    JOIN (SELECT DISTINCT product_id, category_id FROM raw_products) p ON p.product_id = t.product_id
    JOIN month m ON t.order_date <= m.month_end AND (d.shipped_date IS NULL OR d.shipped_date > m.month_end)
    WHERE t.reject_reason IS NULL AND t.status <> 'Cancelled' AND (t.status <> 'Shipped' OR d.shipped_date IS NOT NULL))
SELECT month_end, o.category_id, c.category_name, count(DISTINCT order_id) AS open_orders,
       CAST(sum(cents) AS DOUBLE) / 100 AS open_value_usd,
       count(DISTINCT order_id) FILTER (WHERE overdue) AS overdue_orders,
       CAST(coalesce(sum(cents) FILTER (WHERE overdue), 0) AS DOUBLE) / 100 AS overdue_value_usd
FROM open_line o LEFT JOIN raw_product_categories c ON c.category_id = o.category_id
GROUP BY 1, 2, 3
