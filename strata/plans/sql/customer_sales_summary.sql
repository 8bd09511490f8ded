SELECT c.customer_id, count(DISTINCT f.order_number) AS orders, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM gold_fact_sales f LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1
