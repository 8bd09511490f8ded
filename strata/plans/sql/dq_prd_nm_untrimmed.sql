SELECT prd_nm FROM silver_crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')
