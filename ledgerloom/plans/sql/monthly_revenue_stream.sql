SELECT strftime(o.order_date, '%Y-%m') AS year_month,
       CAST(sum(sign(l.extended_price) * ((2 * abs(CAST(l.extended_price * 100 AS HUGEINT)) * 1000000
            + o.rate_m) // (2 * o.rate_m))) AS DOUBLE) / 100 AS revenue_usd,
       count(*) AS lines
FROM raw_sales_order_lines l JOIN rated o ON o.order_id = l.order_id GROUP BY 1
