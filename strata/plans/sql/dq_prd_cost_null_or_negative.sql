SELECT prd_cost FROM silver_crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
