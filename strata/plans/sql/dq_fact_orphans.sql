SELECT f.* FROM gold_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_customers c WHERE c.customer_key = f.customer_key)
   OR NOT EXISTS (SELECT 1 FROM gold_dim_products p WHERE p.product_key = f.product_key)
