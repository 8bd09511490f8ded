SELECT sls_ord_num, sls_prd_key, column_name, raw_value,
       CASE WHEN raw_value = 0 THEN 'zero' WHEN length(CAST(raw_value AS VARCHAR)) <> 8 THEN 'length'
            ELSE 'invalid_date' END AS reason
FROM (
    SELECT sls_ord_num, sls_prd_key, 'sls_order_dt' AS column_name, sls_order_dt AS raw_value FROM crm_sales_details
    UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_due_dt', sls_due_dt FROM crm_sales_details
) t
WHERE raw_value IS NOT NULL
  AND (raw_value <= 0 OR length(CAST(raw_value AS VARCHAR)) <> 8
       OR try_strptime(CAST(raw_value AS VARCHAR), '%Y%m%d') IS NULL)
