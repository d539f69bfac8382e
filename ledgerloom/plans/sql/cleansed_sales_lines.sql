SELECT line_id, order_id, order_date, customer_id, product_id, quantity, currency_code, status, exchange_rate,
       CASE WHEN reject_reason IS NULL THEN CAST(
           sign(extended_price) * ((2 * abs(CAST(extended_price * 100 AS HUGEINT)) * 1000000 + rate_m) // (2 * rate_m))
           AS DOUBLE) / 100 END AS revenue_usd,
       reject_reason
FROM judged
