-- The silver star over the raw tables, in DuckDB.  Money is in integer cents;
-- a local amount over a rate is rounded half away from zero in integers:
-- sign(a) * ((2 * |a cents| * 1e6 + rate micros) // (2 * rate micros)).
WITH
terr AS (
    SELECT row_number() OVER (ORDER BY territory_id) AS territory_key, territory_id,
           territory_name, territory_type, region_code, territory_type = 'Domestic' AS is_domestic
    FROM raw_territories),
cur AS (
    SELECT row_number() OVER (ORDER BY currency_code) AS currency_key, currency_code
    FROM raw_currencies),
cat AS (
    SELECT row_number() OVER (ORDER BY category_id) AS category_key, category_id, category_name,
           is_capital_equip
    FROM raw_product_categories),
prod AS (
    SELECT row_number() OVER (ORDER BY p.product_id) AS product_key, p.product_id,
           p.product_name, c.category_key
    FROM raw_products p LEFT JOIN cat c ON c.category_id = p.category_id),
emp AS (
    SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id,
           concat_ws(' ', first_name, last_name) AS full_name
    FROM raw_employees),
rated AS (
    SELECT o.*,
           CASE WHEN o.currency_code = 'USD' OR r.exchange_rate IS NULL THEN CAST(1000000 AS HUGEINT)
                ELSE CAST(r.exchange_rate * 1000000 AS HUGEINT) END AS rate_m
    FROM raw_sales_orders o
    LEFT JOIN raw_exchange_rates r ON r.rate_date = o.order_date AND r.to_currency = o.currency_code),
line_usd AS (
    SELECT o.customer_id, l.extended_price, coalesce(o.rate_m, CAST(1000000 AS HUGEINT)) AS rate_m
    FROM raw_sales_order_lines l LEFT JOIN rated o ON o.order_id = l.order_id),
rev AS (
    SELECT customer_id,
           sum(sign(extended_price) * ((2 * abs(CAST(extended_price * 100 AS HUGEINT)) * 1000000
               + rate_m) // (2 * rate_m))) AS rev_c
    FROM line_usd GROUP BY customer_id),
thr AS (
    SELECT max(CASE WHEN rn = (6 * n + 9) // 10 THEN rev_c END) AS p60,
           max(CASE WHEN rn = (9 * n + 9) // 10 THEN rev_c END) AS p90, max(n) AS n
    FROM (SELECT rev_c, row_number() OVER (ORDER BY rev_c) AS rn, count(*) OVER () AS n FROM rev)),
cust AS (
    SELECT row_number() OVER (ORDER BY c.customer_id) AS customer_key, c.customer_id,
           c.company_name, c.country_code, c.country_name, t.is_domestic,
           CASE WHEN rev.rev_c IS NULL THEN NULL
                WHEN rev.rev_c >= thr.p90 THEN 'Enterprise'
                WHEN rev.rev_c >= thr.p60 THEN 'Mid-Market'
                ELSE 'SMB' END AS customer_segment
    FROM raw_customers c
    LEFT JOIN terr t ON t.territory_id = c.territory_id
    LEFT JOIN rev ON rev.customer_id = c.customer_id
    CROSS JOIN thr),
fact0 AS (
    SELECT l.order_id, l.line_id, l.quantity, o.order_date, o.shipped_date, o.status AS order_status,
           CASE WHEN o.order_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
                THEN year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date)
           END AS date_key,
           CASE WHEN o.shipped_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
                THEN year(o.shipped_date) * 10000 + month(o.shipped_date) * 100 + day(o.shipped_date)
           END AS shipped_date_key,
           cu.customer_key, cu.is_domestic, p.product_key, p.category_key, e.employee_key,
           t.territory_key, cr.currency_key, year(o.order_date) AS year,
           CAST(l.extended_price * 100 AS HUGEINT) AS local_c,
           sign(l.extended_price) * ((2 * abs(CAST(l.extended_price * 100 AS HUGEINT)) * 1000000
               + o.rate_m) // (2 * o.rate_m)) AS rev_c,
           CAST(l.unit_cost_usd * l.quantity * 100 AS HUGEINT) AS cost_c
    FROM raw_sales_order_lines l
    JOIN rated o ON o.order_id = l.order_id
    LEFT JOIN prod p ON p.product_id = l.product_id
    LEFT JOIN emp e ON e.employee_id = o.employee_id
    LEFT JOIN cust cu ON cu.customer_id = o.customer_id
    LEFT JOIN terr t ON t.territory_id = o.territory_id
    LEFT JOIN cur cr ON cr.currency_code = o.currency_code),
fact AS (SELECT *, rev_c - cost_c AS profit_c FROM fact0),
day_rate AS (
    SELECT upper(trim(to_currency)) AS code, rate_date, exchange_rate FROM raw_exchange_rates
    QUALIFY row_number() OVER (PARTITION BY upper(trim(to_currency)), rate_date
                               ORDER BY created_at DESC, rate_id DESC) = 1),
header AS (
    SELECT DISTINCT order_id, order_date, customer_id, upper(trim(currency_code)) AS currency_code,
           upper(trim(status)[1]) || lower(trim(status)[2:]) AS status
    FROM raw_sales_orders),
priced AS (
    SELECT h.*, CASE WHEN h.currency_code = 'USD' THEN 1 ELSE r.exchange_rate END AS exchange_rate
    FROM header h ASOF LEFT JOIN day_rate r ON r.code = h.currency_code AND r.rate_date <= h.order_date),
judged AS (
    SELECT l.*, p.order_date, p.customer_id, p.currency_code, p.status, p.exchange_rate,
           CAST(p.exchange_rate * 1000000 AS HUGEINT) AS rate_m,
           CASE WHEN p.order_id IS NULL THEN 'unknown order'
                WHEN (p.customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'unknown customer'
                WHEN (l.product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'unknown product'
                WHEN p.exchange_rate IS NULL THEN 'no rate' END AS reject_reason
    FROM (SELECT DISTINCT line_id, order_id, product_id, quantity, extended_price FROM raw_sales_order_lines) l
    LEFT JOIN priced p ON p.order_id = l.order_id),
trusted AS (
    SELECT line_id, order_id, order_date, customer_id, product_id, status, currency_code, reject_reason,
           CASE WHEN reject_reason IS NULL THEN
               sign(extended_price) * ((2 * abs(CAST(extended_price * 100 AS HUGEINT)) * 1000000 + rate_m) // (2 * rate_m))
           END AS cents
    FROM judged),
version AS (
    SELECT *, row(company_name, contact_first, contact_last, contact_email, phone, address_line1, city,
                  state_province, postal_code, country_code, country_name, territory_id, currency_code,
                  credit_limit_usd, is_active, customer_since, purchase_weight) AS content
    FROM raw_customers
    WINDOW arrival AS (PARTITION BY customer_id ORDER BY created_at)
    QUALIFY row_number() OVER arrival = 1 OR content IS DISTINCT FROM lag(content) OVER arrival),
measures AS (SELECT 1 AS one)
