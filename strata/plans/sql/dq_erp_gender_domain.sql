SELECT DISTINCT gen FROM silver_erp_cust_az12
