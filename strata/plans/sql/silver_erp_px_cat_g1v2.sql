SELECT * FROM silver_erp_px_cat_g1v2
