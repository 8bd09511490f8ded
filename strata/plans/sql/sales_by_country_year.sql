SELECT c.country, c.gender, CAST(year(f.order_date) AS INTEGER) AS order_year,
       count(DISTINCT f.customer_key) AS customers, count(*) AS lines, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
FROM gold_fact_sales f LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
