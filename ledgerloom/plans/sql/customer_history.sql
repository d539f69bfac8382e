SELECT customer_id, row_number() OVER arrival AS version, company_name, contact_first, contact_last, contact_email,
       phone, address_line1, city, state_province, postal_code, country_code, country_name, territory_id,
       currency_code, credit_limit_usd, is_active, customer_since, purchase_weight, created_at AS valid_from,
       lead(created_at) OVER arrival AS valid_to, lead(created_at) OVER arrival IS NULL AS is_current
FROM version
WINDOW arrival AS (PARTITION BY customer_id ORDER BY created_at)
