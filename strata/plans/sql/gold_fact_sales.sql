SELECT * FROM gold_fact_sales
