SELECT DISTINCT bdate FROM silver_erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > current_date
