SELECT CAST(row_number() OVER (ORDER BY t.sales_amount DESC, t.product_key ASC) AS INTEGER) AS rank,
       t.product_key, p.product_number, p.product_name, p.category, t.sales_amount, t.quantity
FROM (SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
      FROM gold_fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) t
JOIN gold_dim_products p ON t.product_key = p.product_key
ORDER BY rank LIMIT 10
