SELECT s.sls_prd_key, s.sls_cust_id, s.sales_lines, s.product_matches, s.customer_matches,
       s.sales_lines * greatest(s.product_matches, 1) * greatest(s.customer_matches, 1) AS fact_rows
FROM (
    SELECT t.sls_prd_key, t.sls_cust_id, t.sales_lines,
           (SELECT count(*) FROM gold_dim_products p WHERE p.product_number = t.sls_prd_key) AS product_matches,
           (SELECT count(*) FROM gold_dim_customers c WHERE c.customer_id = t.sls_cust_id) AS customer_matches
    FROM (SELECT sls_prd_key, sls_cust_id, count(*) AS sales_lines FROM silver_crm_sales_details GROUP BY 1, 2) t
) s
WHERE s.product_matches > 1 OR s.customer_matches > 1
