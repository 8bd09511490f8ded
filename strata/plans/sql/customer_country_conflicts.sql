SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, count(DISTINCT l.cntry) AS countries,
       count(*) AS location_rows
FROM silver_crm_cust_info c JOIN silver_erp_loc_a101 l ON c.cst_key = l.cid
GROUP BY c.cst_id, c.cst_key
HAVING count(DISTINCT l.cntry) > 1
