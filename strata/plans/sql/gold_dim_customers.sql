SELECT * FROM gold_dim_customers
