SELECT customer_key, count(*) AS duplicate_count FROM gold_dim_customers GROUP BY customer_key HAVING count(*) > 1
