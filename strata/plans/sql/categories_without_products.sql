SELECT * FROM silver_erp_px_cat_g1v2 k
WHERE NOT EXISTS (SELECT 1 FROM silver_crm_prd_info p WHERE p.cat_id = k.id)
