-- Silver and gold layers as common table expressions over the raw tables.
-- Orderings spell out NULL placement, since engines differ in their defaults.
silver_crm_cust_info AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_material_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
               AS cst_marital_status,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
           cst_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS FIRST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
                     cst_lastname ASC NULLS LAST, cst_material_status ASC NULLS LAST, cst_gndr ASC NULLS LAST
        ) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ) t
    WHERE rn = 1
),
silver_crm_prd_info AS (
    SELECT prd_id,
           replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
           substring(prd_key, 7, greatest(length(prd_key) - 6, 0)) AS prd_key,
           prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line, ' '))
               WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'other_Sales' WHEN 'T' THEN 'Touring'
               ELSE 'n/a' END AS prd_line,
           CAST(prd_start_dt AS DATE) AS prd_start_dt,
           CAST(CAST(lead(prd_start_dt) OVER (
               PARTITION BY prd_key
               ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                        prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST
           ) AS DATE) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
    FROM crm_prd_info
),
silver_crm_sales_details AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN sls_order_dt IS NULL OR sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN sls_ship_dt IS NULL OR sls_ship_dt <= 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN sls_due_dt IS NULL OR sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                     THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
           sls_quantity,
           CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // sls_quantity ELSE sls_price END AS INTEGER)
               AS sls_price
    FROM crm_sales_details
),
silver_erp_cust_az12 AS (
    SELECT CASE WHEN cid LIKE 'NAS%' THEN substring(cid, 4, length(cid)) ELSE cid END AS cid,
           CASE WHEN bdate > current_date THEN NULL ELSE bdate END AS bdate,
           CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
                ELSE 'n/a' END AS gen
    FROM erp_cust_az12
),
silver_erp_loc_a101 AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
                WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
                WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
                ELSE cntry END AS cntry
    FROM erp_loc_a101
),
silver_erp_px_cat_g1v2 AS (
    SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
),
customers_unkeyed AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM silver_crm_cust_info c
    LEFT JOIN silver_erp_cust_az12 d ON c.cst_key = d.cid
    LEFT JOIN silver_erp_loc_a101 l ON c.cst_key = l.cid
),
gold_dim_customers AS (
    SELECT CAST(row_number() OVER (
               ORDER BY customer_id ASC NULLS LAST, customer_number ASC NULLS LAST, first_name ASC NULLS LAST,
                        last_name ASC NULLS LAST, country ASC NULLS LAST, marital_status ASC NULLS LAST,
                        gender ASC NULLS LAST, birthdate ASC NULLS LAST, create_date ASC NULLS LAST
           ) AS BIGINT) AS customer_key, *
    FROM customers_unkeyed
),
products_unkeyed AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
           k.cat AS category, k.subcat AS subcategory, k.maintenance, p.prd_cost AS cost,
           p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_crm_prd_info p
    LEFT JOIN silver_erp_px_cat_g1v2 k ON p.cat_id = k.id
    WHERE p.prd_end_dt IS NULL
),
gold_dim_products AS (
    SELECT CAST(row_number() OVER (
               ORDER BY start_date ASC NULLS LAST, product_number ASC NULLS LAST, product_id ASC NULLS LAST,
                        product_name ASC NULLS LAST, category_id ASC NULLS LAST, category ASC NULLS LAST,
                        subcategory ASC NULLS LAST, maintenance ASC NULLS LAST, cost ASC NULLS LAST,
                        product_line ASC NULLS LAST
           ) AS BIGINT) AS product_key, *
    FROM products_unkeyed
),
gold_fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
           s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_crm_sales_details s
    LEFT JOIN gold_dim_products p ON s.sls_prd_key = p.product_number
    LEFT JOIN gold_dim_customers c ON s.sls_cust_id = c.customer_id
)
