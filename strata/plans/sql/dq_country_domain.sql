SELECT DISTINCT cntry FROM silver_erp_loc_a101 ORDER BY cntry ASC NULLS LAST
