SELECT DISTINCT prd_line FROM silver_crm_prd_info
