SELECT DISTINCT cst_marital_status FROM silver_crm_cust_info
