SELECT * FROM silver_crm_sales_details
