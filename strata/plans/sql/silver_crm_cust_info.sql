SELECT * FROM silver_crm_cust_info
