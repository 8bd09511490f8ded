SELECT cat_id, count(*) AS product_versions, count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_products
FROM silver_crm_prd_info p
WHERE NOT EXISTS (SELECT 1 FROM silver_erp_px_cat_g1v2 k WHERE k.id = p.cat_id)
GROUP BY cat_id
