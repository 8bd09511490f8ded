SELECT sls_ord_num AS order_number, count(*) AS lines, count(DISTINCT sls_cust_id) AS customers,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM silver_crm_sales_details GROUP BY 1
