SELECT * FROM gold_dim_products
