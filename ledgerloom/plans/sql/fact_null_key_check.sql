SELECT key_column, null_count, CASE WHEN null_count = 0 THEN 'OK' ELSE 'WARN' END AS status
FROM (UNPIVOT (SELECT count_if(date_key IS NULL) AS date_key,
                      count_if(customer_key IS NULL) AS customer_key,
                      count_if(product_key IS NULL) AS product_key,
                      count_if(employee_key IS NULL) AS employee_key,
                      count_if(territory_key IS NULL) AS territory_key,
                      count_if(currency_key IS NULL) AS currency_key FROM fact)
      ON COLUMNS(*) INTO NAME key_column VALUE null_count)
