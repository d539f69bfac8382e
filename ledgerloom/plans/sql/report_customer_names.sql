SELECT DISTINCT company_name FROM cust
