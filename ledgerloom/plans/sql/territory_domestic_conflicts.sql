SELECT DISTINCT o.order_id, o.customer_id, o.territory_id AS order_territory_id,
       c.territory_id AS customer_territory_id
FROM raw_sales_orders o
JOIN raw_territories ot ON ot.territory_id = o.territory_id
JOIN raw_customers c ON c.customer_id = o.customer_id
JOIN raw_territories ct ON ct.territory_id = c.territory_id
WHERE ot.territory_type <> ct.territory_type
