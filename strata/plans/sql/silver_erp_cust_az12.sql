SELECT * FROM silver_erp_cust_az12
