SELECT c.currency_code, coalesce(d.days, 0) AS days_with_rate,
       1096 - coalesce(d.days, 0) AS missing_days, coalesce(d.rep, 0) AS repeated_days,
       coalesce(d.conf, 0) AS conflicting_days,
       CASE WHEN 1096 - coalesce(d.days, 0) = 0 AND coalesce(d.rep, 0) = 0 THEN 'OK' ELSE 'WARN' END
           AS status
FROM raw_currencies c
LEFT JOIN (SELECT to_currency, count(*) AS days, count_if(n > 1) AS rep, count_if(k > 1) AS conf
           FROM (SELECT to_currency, rate_date, count(*) AS n, count(DISTINCT exchange_rate) AS k
                 FROM raw_exchange_rates
                 WHERE rate_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
                 GROUP BY 1, 2)
           GROUP BY 1) d ON d.to_currency = c.currency_code
WHERE NOT c.is_base_currency
