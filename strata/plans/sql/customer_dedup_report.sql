SELECT r.cst_id, r.raw_rows, d.distinct_rows, r.null_dates, s.cst_create_date AS kept_create_date
FROM (SELECT cst_id, count(*) AS raw_rows, count(*) FILTER (WHERE cst_create_date IS NULL) AS null_dates
      FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id) r
JOIN (SELECT cst_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL) x
      GROUP BY cst_id) d ON r.cst_id = d.cst_id
JOIN silver_crm_cust_info s ON r.cst_id = s.cst_id
