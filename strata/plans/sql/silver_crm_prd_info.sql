SELECT * FROM silver_crm_prd_info
