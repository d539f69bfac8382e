, pool AS (
    SELECT territory_id, employee_id,
           row_number() OVER (PARTITION BY territory_id ORDER BY employee_id) - 1 AS idx,
           count(*) OVER (PARTITION BY territory_id) AS k
    FROM raw_employees WHERE territory_id IS NOT NULL),
o AS (SELECT DISTINCT order_id, territory_id FROM raw_sales_orders)
SELECT o.order_id, o.territory_id, coalesce(p.employee_id, 1) AS assigned_employee_id,
       p.employee_id IS NULL AS is_fallback
FROM o LEFT JOIN pool p ON p.territory_id = o.territory_id AND p.idx = o.order_id % p.k
