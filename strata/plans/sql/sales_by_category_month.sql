SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, count(*) AS lines,
       count(DISTINCT f.order_number) AS orders, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2
