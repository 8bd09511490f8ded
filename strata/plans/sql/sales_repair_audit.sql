SELECT * FROM (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales AS raw_sales, sls_quantity AS raw_quantity,
           sls_price AS raw_price,
           CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                     THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sales,
           CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // sls_quantity ELSE sls_price END AS INTEGER)
               AS price
    FROM crm_sales_details
) t
WHERE sales IS DISTINCT FROM raw_sales OR price IS DISTINCT FROM raw_price
