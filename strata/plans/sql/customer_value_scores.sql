SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS orders_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER () AS INTEGER) AS sales_score
FROM (
    SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_order_date, count(DISTINCT sls_ord_num) AS orders,
           CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount
    FROM silver_crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1
)
