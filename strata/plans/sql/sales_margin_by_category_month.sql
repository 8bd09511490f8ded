SELECT k.category, CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       count(v.prd_key) AS costed_lines, CAST(sum(s.sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount,
       CAST(sum(CAST(v.prd_cost AS BIGINT) * s.sls_quantity) AS BIGINT) AS cost_amount,
       CAST(sum(s.sls_sales - CAST(v.prd_cost AS BIGINT) * s.sls_quantity) AS BIGINT) AS margin_amount
FROM silver_crm_sales_details s
LEFT JOIN (
    SELECT * FROM (
        SELECT prd_key, cat_id, prd_cost, prd_start_dt,
               CAST(lead(prd_start_dt) OVER (
                   PARTITION BY prd_key
                   ORDER BY prd_start_dt ASC, prd_id ASC NULLS LAST, cat_id ASC NULLS LAST, prd_cost ASC NULLS LAST
               ) - INTERVAL 1 DAY AS DATE) AS valid_to
        FROM silver_crm_prd_info
        WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
    ) r
    WHERE valid_to IS NULL OR valid_to >= prd_start_dt
) v ON s.sls_prd_key = v.prd_key AND s.sls_order_dt >= v.prd_start_dt
   AND (v.valid_to IS NULL OR s.sls_order_dt <= v.valid_to)
LEFT JOIN (
    SELECT id, min(cat) AS category FROM silver_erp_px_cat_g1v2 WHERE id IS NOT NULL GROUP BY id
) k ON v.cat_id = k.id
GROUP BY 1, 2
