SELECT 'erp_cust_az12' AS source, cid, count(*) AS row_count FROM silver_erp_cust_az12 d
WHERE NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c WHERE c.cst_key = d.cid) GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101' AS source, cid, count(*) AS row_count FROM silver_erp_loc_a101 l
WHERE NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c WHERE c.cst_key = l.cid) GROUP BY cid
