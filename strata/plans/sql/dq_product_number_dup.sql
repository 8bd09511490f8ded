SELECT product_number, count(*) AS duplicate_count FROM gold_dim_products GROUP BY product_number HAVING count(*) > 1
