SELECT cst_key FROM silver_crm_cust_info WHERE cst_key <> trim(cst_key, ' ')
