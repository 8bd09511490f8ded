SELECT * FROM silver_erp_loc_a101
