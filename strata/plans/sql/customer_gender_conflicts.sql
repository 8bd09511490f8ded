SELECT DISTINCT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_crm_cust_info c JOIN silver_erp_cust_az12 d ON c.cst_key = d.cid
WHERE c.cst_gndr <> 'n/a' AND d.gen <> 'n/a' AND c.cst_gndr <> d.gen
